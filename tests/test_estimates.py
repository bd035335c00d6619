"""Jobs without an exact answer: approximate aggregates stay within their
stated error of the exact values, and the retirement forecast beats a
fleet-wide guess on components it did not learn from."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cranklog import jobs
from cranklog.operators import reports


def test_approx_quantiles_within_one_percent_rank(spark, data_dir):
    f = jobs.Fleet(spark, str(data_dir / "sf0.001"))
    retired = reports.retired_distances(f.chosen_summary)
    values = {}
    for r in retired.collect():
        values.setdefault(r.type, []).append(r.km_c / 100)
    got = {r.type: r for r in reports.approx_retirement_quantiles(retired).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (t, q, est)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0 if n < 100 else 1)


def test_approx_distinct_within_five_percent(spark, data_dir):
    records = jobs.Fleet(spark, str(data_dir / "sf0.01")).tables.component_records
    exact = {r.type: r.n for r in records.groupBy("type").agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.type: (r.rows, r.approx_components) for r in reports.approx_distinct_components(records).collect()}
    rows = {r.type: r.n for r in records.groupBy("type").agg(F.count("*").alias("n")).collect()}
    for t, n in exact.items():
        assert got[t][0] == rows[t]
        assert abs(got[t][1] - n) <= 0.05 * n


def test_forecast_beats_fleet_mean_on_held_out_components(spark, data_dir):
    f = jobs.Fleet(spark, str(data_dir / "sf0.01"))
    life = f.service_life.where(F.col("distance_km").isNotNull()).withColumn("fold", F.abs(F.hash("component_id")) % 5)
    train, test = life.where(F.col("fold") != 0), life.where(F.col("fold") == 0)
    summary = test.select(F.lit(0).alias("run_id"), F.col("component_id").alias("id"), "user_id", "type", F.lit("installed").alias("status"), F.lit(0).alias("km_c"))
    forecast = reports.retirement_forecast(summary, train)
    pred = forecast.select(F.col("component_id"), "predicted_km_at_retirement").join(test.select("component_id", "distance_km"), "component_id")
    fleet_mean = train.agg(F.avg("distance_km")).first()[0]
    rows = [r for r in pred.collect() if r.predicted_km_at_retirement is not None]
    assert len(rows) >= 20
    model_err = sum(abs(r.predicted_km_at_retirement - r.distance_km) for r in rows) / len(rows)
    naive_err = sum(abs(fleet_mean - r.distance_km) for r in rows) / len(rows)
    assert model_err < naive_err


def test_forecast_is_never_below_the_distance_ridden(spark, data_dir):
    forecast = jobs.retirement_forecast_job(spark, str(data_dir / "sf0.001"))
    assert forecast.count() > 50
    assert forecast.where("remaining_km < 0").count() == 0
    assert forecast.select("predicted_km_at_retirement").distinct().count() > 50


def test_variant_reports_count_every_component(spark, data_dir):
    root = str(data_dir / "sf0.001")
    total = jobs.lifetime_analysis_job(spark, root).agg(F.sum("total_components"), F.sum("retired_count")).first()
    for job in (jobs.type_folded_lifetime_job, jobs.net_lifetime_analysis_job):
        assert job(spark, root).agg(F.sum("total_components"), F.sum("retired_count")).first() == total
    wear = jobs.wear_by_ride_tag_job(spark, root)
    assert wear.where("min_km > avg_km OR avg_km > max_km OR components < 1").count() == 0 and wear.count() > 5
