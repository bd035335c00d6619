"""Costs and due dates of a few parts, worked out by hand.  All parts and prices are made up."""

from __future__ import annotations

from cranklog.operators import upkeep

SUMMARY = "run_id long, id string, user_id string, bike_id string, type string, status string, km_c long"
PARTS = [
    (1, "old", "u", "b", "chain", "retired", 200_000),
    (1, "new", "u", "b", "chain", "installed", 50_000),
    (1, "spare", "u", None, "chain", "installed", None),
    (1, "bell", "u", "b", "bell", "installed", 100),
]


def test_refunds_and_unused_parts(spark):
    bought = [("old", 3000, "EUR"), ("old", -1000, "EUR"), ("new", 4000, "EUR"), ("new", None, "EUR"), ("bell", 500, "USD"), ("gone", 9, "EUR")]
    got = upkeep.parts_cost(spark.createDataFrame(PARTS, SUMMARY), spark.createDataFrame(bought, "component_id string, price_cents long, currency string"))
    assert sorted(map(tuple, got.collect())) == [("u", "b", "bell", "USD", 1, 5.0, 0.0, None), ("u", "b", "chain", "EUR", 2, 60.0, 2000.0, 0.01)]


def test_basis_and_days_left(spark):
    lifetime = spark.createDataFrame([("u", "b", "chain", 1500.0), ("u", "b", "bell", None)], "user_id string, bike_id string, type string, avg_km_at_retirement double")
    growth = spark.createDataFrame([(1, "b", 10.0, 200.0)], "run_id long, bike_id string, days double, distance_km_delta double")
    got = upkeep.maintenance_plan(spark.createDataFrame(PARTS, SUMMARY), lifetime, growth)
    found = {r.component_id: (r.expected_km, r.basis, r.remaining_km, r.km_per_day, r.days_left) for r in got.collect()}
    assert found == {"new": (1500.0, "bike", 1000.0, 20.0, 50.0), "spare": (2000.0, "fleet", 2000.0, None, None), "bell": (None, "none", None, 20.0, None)}
