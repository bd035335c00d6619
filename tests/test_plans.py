"""Publishing: rejected runs keep earlier output, reruns change nothing, and
the component history does not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import functions as F

from cranklog import jobs
from cranklog.operators import history, runs
from cranklog.plans import convert, history_state, ingest


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def publish(spark, f, out):
    base = {"bikes": f.bikes, "bike_usage": f.bike_usage, "bike_strava": f.bike_strava, "components": f.components, "component_usage": f.usage}
    return convert.publish(spark, out, f.complete, base, f.installations, f.documents, f.key_audit)


def test_failing_run_keeps_earlier_output(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    out = str(tmp_path / "published")
    f = jobs.Fleet(spark, root)
    first = rows_of(publish(spark, f, out).lifetime)
    victim = f.passing.orderBy("run_id").first().run_id
    before = [r for r in first if r[0] == victim]
    assert before
    # A publication that stopped half-way leaves a table without a list of runs.
    f.bikes.write.parquet(f"{out}/bikes/v=1")

    class Broken(jobs.Fleet):
        @property
        def landed_components(self):
            rows = super().landed_components
            dup = rows.where((F.col("run_id") == victim) & (F.col("list") == "retired")).limit(1).withColumn("position", F.lit(99999))
            return rows.unionByName(dup)

    broken = Broken(spark, root)
    assert broken.key_audit.where((F.col("run_id") == victim) & (F.col("table_name") == "components")).count() >= 1
    second = publish(spark, broken, out).lifetime
    assert rows_of(second.where(F.col("run_id") == victim)) == before
    assert rows_of(second) == first


def test_ingest_rerun_skips_written_runs(spark, data_dir, tmp_path):
    t = jobs.Fleet(spark, str(data_dir / "odd")).tables
    out = str(tmp_path / "ingest")
    report = rows_of(ingest.ingest(spark, out, t.fetch_runs, t.bike_records, t.component_records))
    logged = spark.read.parquet(f"{out}/_ingested_runs").count()
    again = rows_of(ingest.ingest(spark, out, t.fetch_runs, t.bike_records, t.component_records))
    assert report == again
    assert spark.read.parquet(f"{out}/_ingested_runs").count() == logged
    snap = ingest.read_snapshot(spark, out, "component_records", t.component_records.schema)
    assert rows_of(snap) == rows_of(runs.landed_components(t.component_records, t.fetch_runs))


def test_history_is_order_free_and_idempotent(spark, data_dir, tmp_path):
    f = jobs.Fleet(spark, str(data_dir / "sf0.001"))
    cand = history.history_rows(runs.landed_components(f.tables.component_records, f.tables.fetch_runs), f.complete).cache()
    one_shot = rows_of(history.history_view(history.merge_history(None, cand)))
    run_ids = sorted(r.run_id for r in cand.select("run_id").distinct().collect())
    root = str(tmp_path / "history")
    for rid in reversed(run_ids):
        history_state.apply_runs(spark, root, cand.where(F.col("run_id") == rid))
    history_state.apply_runs(spark, root, cand.where(F.col("run_id") == run_ids[0]))
    assert rows_of(history_state.read_history(spark, root)) == one_shot
