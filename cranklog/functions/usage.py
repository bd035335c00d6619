"""Tests on nested usage-like objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(struct_name: str, fields: list[str], any_key: bool = False) -> Column:
    """True when the struct is present and at least one of its fields is set.

    An all-NULL struct stands for the empty object ``{}``; zeros count as set.
    With ``any_key`` every struct counts: its source tells ``{}`` from an object
    whose values are all null.
    """
    present = F.col(struct_name).isNotNull()
    if any_key:
        return present
    any_set = F.lit(False)
    for f in fields:
        any_set = any_set | F.col(f"{struct_name}.{f}").isNotNull()
    return present & any_set
