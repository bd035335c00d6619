"""The bucketed overlap join against an all-pairs check on crafted intervals."""

from __future__ import annotations

import datetime as dt
import random

from cranklog.operators import intervals

SCHEMA = "file_name string, ordinal int, id string, component_id string, target_type string, target_id string, added timestamp, removed timestamp, open boolean, span_days double"


def brute(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[3] != b[3] or not a[2] < b[2]:
                continue
            a_end = None if a[8] else a[7]
            b_end = None if b[8] else b[7]
            if (b_end is None or a[6] < b_end) and (a_end is None or b[6] < a_end):
                start = max(a[6], b[6])
                end = b_end if a_end is None else a_end if b_end is None else min(a_end, b_end)
                out.add((a[3], a[2], b[2], start, end))
    return out


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for c in range(40):
        for k in range(rng.randint(1, 6)):
            start = base + dt.timedelta(days=rng.randint(0, 900), hours=rng.randint(0, 23))
            is_open = rng.random() < 0.2
            end = None if is_open else start + dt.timedelta(days=rng.randint(0, 400))
            rows.append((f"f{c}", k, f"c{c}-i{k}", f"c{c}", "bike", "b", start, end, is_open, None))
    # touching intervals do not overlap; an equal start and end pair does not either
    rows.append(("t", 0, "t-a", "ct", "bike", "b", base, base + dt.timedelta(days=10), False, None))
    rows.append(("t", 1, "t-b", "ct", "bike", "b", base + dt.timedelta(days=10), None, True, None))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in intervals.overlapping_installations(df, bucket_days=7).collect()}
    assert got == brute(rows)
    assert not any(r[0] == "ct" for r in got)
