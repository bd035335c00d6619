"""Text normalisation for component types and stored file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_type(c) -> Column:
    """Type as it appears in a stored file name: every '/' and ' ' becomes '-'."""
    return F.translate(_col(c), "/ ", "--")


def fold_type(c) -> Column:
    """Type with outer white space removed, inner runs of white space made one
    space, and Unicode lower case; spelling variants of one word fold together."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
