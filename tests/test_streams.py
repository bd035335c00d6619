"""Streaming jobs give the batch answer whatever the file order and batch
split, and a restart from the checkpoint does not count anything twice."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cranklog import jobs
from cranklog.operators import refresh, runs
from cranklog.schemas import COMPONENT_RECORDS
from cranklog.streaming import fleet_streams


def split_table(spark, df, folder, parts, seed):
    """Write df as ``parts`` files, one per chunk, in a shuffled order."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], df.schema).coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_list_counts_any_split_and_restart(spark, root, tmp_path):
    f = jobs.Fleet(spark, root)
    records = f.tables.component_records
    expected = rows_of(runs.landed_components(records).groupBy("run_id", "list").count())
    folder = str(tmp_path / "records")
    split_table(spark, records.unionByName(records.limit(40)), folder, 6, seed=3)
    work = str(tmp_path / "work")
    got = fleet_streams.list_counts(spark, folder, work, files_per_batch=1)
    assert rows_of(got.select("run_id", "list", "rows")) == expected
    again = fleet_streams.list_counts(spark, folder, work, files_per_batch=1)
    assert rows_of(again.select("run_id", "list", "rows")) == expected
    split_table(spark, records.limit(25), folder, 2, seed=4)
    after_copies = fleet_streams.list_counts(spark, folder, work, files_per_batch=1)
    assert rows_of(after_copies.select("run_id", "list", "rows")) == expected


def test_pairs_and_refresh_any_split(spark, root, tmp_path):
    f = jobs.Fleet(spark, root)
    cp_folder, ip_folder = str(tmp_path / "cp"), str(tmp_path / "ip")
    split_table(spark, f.tables.component_payloads, cp_folder, 5, seed=1)
    split_table(spark, f.tables.installation_payloads, ip_folder, 4, seed=2)
    batch_refresh = rows_of(jobs.refresh_details_job(spark, root))
    streamed = fleet_streams.refresh_upsert(spark, f.stored, f.plan, cp_folder, ip_folder, str(tmp_path / "w1"), files_per_batch=1)
    assert rows_of(streamed) == batch_refresh
    pairs, late = fleet_streams.pair_payloads(spark, f.tables.fetch_runs, cp_folder, ip_folder, str(tmp_path / "w2"), files_per_batch=1)
    assert rows_of(pairs) == rows_of(jobs.stream_pair_payloads_job(spark, root))
    started = {r.run_id: r.started_at for r in f.tables.fetch_runs.collect()}
    expected = Counter()
    for kind, payloads in (("component", f.tables.component_payloads), ("installations", f.tables.installation_payloads)):
        for r in payloads.select("run_id", "received_at").collect():
            expected[r.run_id, kind] += r.run_id not in started or r.received_at > started[r.run_id] + dt.timedelta(days=1)
    assert {(r.run_id, r.kind): r.late_rows for r in late.collect()} == dict(+expected)
    assert +expected
    assert set(refresh.pair_details(f.pairs).columns) == set(pairs.columns)


def test_retirement_feed_and_monitor_any_split(spark, root, tmp_path):
    f = jobs.Fleet(spark, root)
    rec_folder = str(tmp_path / "rec")
    split_table(spark, f.tables.component_records, rec_folder, 5, seed=9)
    feed = fleet_streams.retirement_feed(spark, f.complete, rec_folder, str(tmp_path / "w3"), files_per_batch=1)
    assert rows_of(feed) == rows_of(jobs.stream_retirement_feed_job(spark, root))
    cp_folder, ip_folder = str(tmp_path / "cp"), str(tmp_path / "ip")
    split_table(spark, f.tables.component_payloads, cp_folder, 3, seed=5)
    split_table(spark, f.tables.installation_payloads, ip_folder, 3, seed=6)
    mon = fleet_streams.fetch_monitor(spark, cp_folder, ip_folder, str(tmp_path / "w4"), files_per_batch=1)
    assert rows_of(mon) == rows_of(jobs.stream_fetch_monitor_job(spark, root))


def test_retired_component_is_emitted_once(spark, tmp_path):
    # Runs and records made up for the test: run 2 lands first, then run 3 and a copy, then the earlier run 1.
    complete = spark.createDataFrame([(i, dt.datetime(2025, 1, i)) for i in (1, 2, 3)], "run_id long, started_at timestamp")
    folder, work = str(tmp_path / "records"), str(tmp_path / "work")
    emitted = []
    for run in (2, 3, 2, 1, 3):
        row = (run, "retired", 0, "c", "Chain", "chain", "u", None, None, None, None)
        spark.createDataFrame([row], COMPONENT_RECORDS).write.mode("append").parquet(folder)
        feed = fleet_streams.retirement_feed(spark, complete, folder, work)
        emitted.append(spark.read.parquet(f"{work}/retirement_feed").count())
    assert emitted == [1, 1, 1, 2, 2]
    assert [r.run_id for r in feed.collect()] == [1]
