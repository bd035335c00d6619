"""Exact half-up rounding for the reports.

Reports show distance in km and time in hours to two decimals, and averages
of those rounded values rounded again.  Doubles cannot hold 1.005 exactly, so
all rounding happens on integers: distances go through their exact decimal
value, averages are computed as integer sums of hundredths divided with an
exact half-up (away from zero) rule, and only the final value becomes a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_div(numerator, denominator) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero.

    ``denominator`` must be positive; both may be columns or literals.  A NULL
    operand, or a zero denominator, gives NULL.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)") if isinstance(denominator, (str, Column)) else F.lit(denominator).cast("decimal(38,0)")
    magnitude = (F.abs(n) * 2 + d).cast("decimal(38,0)")
    # taking off the remainder first keeps the decimal division exact
    quotient = ((magnitude - magnitude % (d * 2)) / (d * 2)).cast("long")
    return F.when(d > 0, F.signum(n).cast("long") * quotient)


def km_hundredths(distance_m) -> Column:
    """Distance in metres as whole hundredths of a km, rounded half-up.

    Works on the exact decimal value of the double (1005 m gives 101).
    """
    exact = _col(distance_m).cast("decimal(38,9)")
    return (F.round(exact, -1) / 10).cast("long")


def hours_hundredths(moving_time_s) -> Column:
    """Moving time in seconds as whole hundredths of an hour, rounded half-up."""
    return half_up_div(_col(moving_time_s), 36)


def scaled(hundredths, places: int = 2) -> Column:
    """An integer count of 10^-places units as a double."""
    return _col(hundredths).cast("double") / F.lit(float(10**places))


def to_hundredths(value) -> Column:
    """A double already holding two decimals, as its integer hundredths."""
    return F.round(_col(value).cast("decimal(38,9)"), 2).cast("decimal(38,2)") * 100


def avg_half_up(units, places: int = 2) -> Column:
    """Aggregate: the average of integer ``units`` (10^-places each), rounded
    half-up to the same unit and returned as a double; NULL when no value."""
    u = _col(units)
    total = F.sum(u.cast("decimal(38,0)"))
    count = F.count(u)
    return scaled(half_up_div(total, count), places)
