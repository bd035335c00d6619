"""Column expressions shared by the jobs; all are built-in Spark functions."""

from cranklog.functions.numbers import avg_half_up, half_up_div, hours_hundredths, km_hundredths, scaled, to_hundredths
from cranklog.functions.text import fold_type, safe_type
from cranklog.functions.timestamps import SENTINEL, days_between, instant, is_readable, null_sentinel
from cranklog.functions.usage import non_empty

__all__ = [
    "SENTINEL",
    "avg_half_up",
    "days_between",
    "hours_hundredths",
    "to_hundredths",
    "fold_type",
    "half_up_div",
    "instant",
    "is_readable",
    "km_hundredths",
    "non_empty",
    "null_sentinel",
    "safe_type",
    "scaled",
]
