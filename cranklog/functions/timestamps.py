"""ISO-8601 text timestamps as the service writes them.

Values arrive as text; ``0001-01-01T00:00:00Z`` means "not set".  A value
is readable when it has the form ``YYYY-MM-DDTHH:MM:SS`` with an optional
fraction and a ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset, and names a real
date and time.  Readable values become UTC instants; everything else is NULL.
Comparing instants, not text, keeps mixed formats in chronological order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cranklog.schemas import SENTINEL

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed(c) -> Column:
    """The instant named by readable text (sentinel included), else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(c)).otherwise(F.lit(None).cast("timestamp"))


def is_readable(c) -> Column:
    """True for text of the accepted form that names a real date and time."""
    return parsed(c).isNotNull()


def instant(c) -> Column:
    """UTC instant of readable text, NULL for NULL, sentinel or other text."""
    c = _col(c)
    return F.when(c == F.lit(SENTINEL), F.lit(None).cast("timestamp")).otherwise(parsed(c))


def null_sentinel(c) -> Column:
    """Raw text with NULL in place of the "not set" sentinel."""
    c = _col(c)
    return F.when(c == F.lit(SENTINEL), F.lit(None).cast("string")).otherwise(c)


def days_between(later, earlier) -> Column:
    """Fractional days of 86,400 s from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(86_400_000_000.0)
