"""Sketches of months against exact counts.  All runs and ids are made up."""

from __future__ import annotations

import datetime as dt

from cranklog.plans import monthly_sketches


def test_shared_components_are_near_exact_counts(spark, tmp_path):
    runs = [(1, dt.datetime(2025, 1, 31, 23)), (2, dt.datetime(2025, 2, 1)), (3, dt.datetime(2025, 4, 9)), (4, dt.datetime(2025, 2, 20))]
    sets = {1: range(0, 60_000), 2: range(30_000, 50_000), 3: range(90_000, 90_100), 4: range(45_000, 80_000)}
    complete = spark.createDataFrame(runs, "run_id long, started_at timestamp")
    rows = spark.createDataFrame([(run, f"c{i}") for run, ids in sets.items() for i in ids], "run_id long, id string")
    root = str(tmp_path / "sketches")
    for batch in ("run_id < 3", "run_id > 1"):  # run 2 comes twice
        monthly_sketches.add_runs(root, complete.where(batch), rows)
    months = {dt.date(2025, 1, 1): {*sets[1]}, dt.date(2025, 2, 1): {*sets[2], *sets[4]}, dt.date(2025, 4, 1): {*sets[3]}}
    found = monthly_sketches.shared_components(monthly_sketches.monthly(spark, root)).collect()
    assert {(r.month, r.other_month) for r in found} == {(a, b) for a in months for b in months if a <= b}
    for r in found:
        a, b = months[r.month], months[r.other_month]
        assert abs(r.components - len(a)) <= 0.05 * len(a) and abs(r.other_components - len(b)) <= 0.05 * len(b)
        assert abs(r.shared - len(a & b)) <= 0.05 * len(a | b)
        assert r.month != r.other_month or r.components == r.other_components == r.shared
