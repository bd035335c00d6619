"""The live report and the missing halves over several arrivals.  Payloads are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cranklog import jobs
from cranklog.operators import runs
from cranklog.schemas import COMPONENT_PAYLOADS, INSTALLATION_PAYLOADS
from cranklog.streaming import fleet_streams


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_is_right_after_every_arrival(spark, data_dir, tmp_path):
    root, folder, work = str(data_dir / "sf0.001"), str(tmp_path / "runs"), str(tmp_path / "work")
    fleet = jobs.Fleet(spark, root)
    landed = fleet.tables.fetch_runs
    # The newest runs land among the first, some old ones last, and some twice.
    arrivals = [landed.where("run_id % 3 = 0"), landed.where("run_id % 3 = 1 OR run_id % 6 = 0"), landed.where("run_id % 3 = 2")]
    versions = []
    for i, rows in enumerate(arrivals):
        rows.coalesce(1).write.mode("append").parquet(folder)
        got = jobs.live_lifetime(spark, root, folder, work)
        so_far = fleet.of_runs(landed.where(" OR ".join(["run_id % 3 = 0", "run_id % 3 = 1", "run_id % 3 = 2"][: i + 1])))
        assert rows_of(got.select(so_far.lifetime.columns)) == rows_of(so_far.lifetime)
        versions.append(sorted(p.name for p in (tmp_path / "work" / "report").iterdir()))
    # Only accounts with a newer run were written again.
    accounts = [spark.read.parquet(f"{work}/report/{v}/accounts") for v in versions[-1]]
    assert accounts[-1].count() < runs.complete_runs(landed).select("user_id").distinct().count()
    landed.coalesce(1).write.mode("append").parquet(folder)
    jobs.live_lifetime(spark, root, folder, work)
    assert sorted(p.name for p in (tmp_path / "work" / "report").iterdir()) == versions[-1]


def test_missing_halves_are_reported_once_and_not_too_early(spark, tmp_path):
    day = dt.datetime(2025, 5, 1)
    runs = spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=3))], "run_id long, started_at timestamp")
    components, installations, work = (str(tmp_path / n) for n in ("components", "installations", "work"))
    body = ("c", "Chain", "chain", "u", None, None, None, None)

    (tmp_path / "installations").mkdir()

    def land(folder, schema, value, *rows):
        made = [(i, run, part, day + dt.timedelta(hours=hour), status, value if status == 200 else None) for i, run, part, hour, status in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(folder)

    def report(days):
        as_of = F.lit(day + dt.timedelta(days=days))
        found = fleet_streams.missing_halves(spark, runs, components, installations, work, as_of)
        return sorted((r.run_id, r.component_id, r.missing, r.fetch_id) for r in found.collect())

    # Exactly 24 hours is in time, 25 isn't; part "d" came twice, part "e" failed.
    land(components, COMPONENT_PAYLOADS, body, (1, 1, "a", 1, 200), (2, 1, "b", 24, 200), (3, 1, "d", 2, 200), (4, 1, "d", 3, 200), (5, 1, "e", 1, 500), (6, 2, "a", 73, 200))
    assert report(1) == []
    land(installations, INSTALLATION_PAYLOADS, [], (1, 1, "a", 2, 200), (2, 1, "b", 25, 200), (3, 1, "e", 5, 200), (4, 3, "z", 1, 200))
    first = [(1, "b", "installations", 2), (1, "d", "installations", 4), (1, "e", "component", 3)]
    assert report(2) == first
    assert report(3) == first
    assert report(9) == [*first, (2, "a", "installations", 6)]
