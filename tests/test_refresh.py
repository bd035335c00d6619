"""Refresh planning and application on hand-made stored files and payloads.

Ids, names and payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from cranklog.operators import details, refresh
from cranklog.plans import refresh_state
from cranklog.schemas import COMPONENT_PAYLOADS, COMPONENT_RECORDS, FETCH_RUNS, INSTALLATION_PAYLOADS

T0 = dt.datetime(2025, 1, 1)


def lists(spark, rows):
    full = [(1, lst, pos, cid, cid, ctype, "u1", None, None, None, None) for lst, pos, cid, ctype in rows]
    return spark.createDataFrame(full, COMPONENT_RECORDS)


def runs(spark, statuses=(200, 200, 200, 200)):
    return spark.createDataFrame([(1, "u1", T0, *statuses)], FETCH_RUNS)


def stored(spark, names):
    df = spark.createDataFrame([(n, T0, "{}") for n in names], "file_name string, stored_at timestamp, body string")
    return details.stored_files(df)


def payloads(spark, ok_ids, failed_ids=()):
    comp = [(i, 1, cid, T0, 200, (cid, "n", "chain", "u1", None, None, None, None)) for i, cid in enumerate(ok_ids)]
    comp += [(100 + i, 1, cid, T0, 503, None) for i, cid in enumerate(failed_ids)]
    inst = [(200 + i, 1, cid, T0, 200, []) for i, cid in enumerate(ok_ids)]
    return spark.createDataFrame(comp, COMPONENT_PAYLOADS), spark.createDataFrame(inst, INSTALLATION_PAYLOADS)


def plan_for(spark, list_rows, stored_names, statuses=(200, 200, 200, 200)):
    planned = refresh.planned_ids(runs(spark, statuses), lists(spark, list_rows))
    return refresh.refresh_plan(planned, stored(spark, stored_names))


def test_all_five_actions(spark):
    rows = [("retired", 0, "a", "chain"), ("retired", 1, "b", "chain"), ("installed", 0, "c", "tire"), ("not_installed", 0, "d", "hub"), ("installed", 1, "e", "cable/housing")]
    names = ["a--chain--RETIRED.json", "b--chain.json", "c--tire--RETIRED.json", "d--hub.json"]
    got = {r.component_id: r.action for r in plan_for(spark, rows, names).collect()}
    assert got == {"a": "skip", "b": "retire", "c": "reactivate", "d": "update", "e": "insert"}


def test_later_list_wins_and_incomplete_run_plans_nothing(spark):
    rows = [("retired", 0, "a", "chain"), ("installed", 0, "a", "Chain")]
    got = [(r.list, r.type, r.safe_type) for r in plan_for(spark, rows, []).collect()]
    assert got == [("installed", "Chain", "Chain")]
    assert plan_for(spark, rows, [], statuses=(200, None, 200, 200)).count() == 0


def test_failed_fetch_keeps_old_file_and_rerun_is_stable(spark, tmp_path):
    rows = [("installed", 0, "c", "tire"), ("installed", 1, "d", "hub")]
    names = ["c--tire.json", "d--hub.json", "z--old.json"]
    plan = plan_for(spark, rows, names)
    cp, ip = payloads(spark, ok_ids=["c"], failed_ids=["d"])
    pairs = refresh.paired_payloads(cp, ip)
    stats = refresh.refresh_stats(plan, pairs).collect()[0]
    assert (stats.planned, stats.downloaded, stats.updated, stats.skipped, stats.failed) == (2, 1, 2, 0, 1)
    root = str(tmp_path / "state")
    first = sorted(map(tuple, refresh_state.refresh_state(spark, root, stored(spark, names), plan, pairs).collect()))
    second = sorted(map(tuple, refresh_state.refresh_state(spark, root, stored(spark, names), plan, pairs).collect()))
    assert first == second
    assert [r[0] for r in first] == ["c--tire.json", "d--hub.json", "z--old.json"]
    assert {r[0]: r[3] for r in first} == {"c--tire.json": "fetched", "d--hub.json": "stored", "z--old.json": "stored"}


def test_renamed_type_replaces_every_old_file(spark):
    rows = [("retired", 0, "a", "chain")]
    names = ["a--chain.json", "a--old-type.json"]
    plan = plan_for(spark, rows, names)
    cp, ip = payloads(spark, ok_ids=["a"])
    state = refresh.apply_refresh(stored(spark, names), plan, refresh.paired_payloads(cp, ip))
    assert [r.file_name for r in state.collect()] == ["a--chain--RETIRED.json"]


def test_quarantine_reasons(spark):
    # Bodies below are made up for the test, including the broken ones.
    bodies = [
        ("ok--a.json", '{"component": {"id": "a"}, "installations": []}'),
        ("empty--a.json", "  "),
        ("cut--a.json", '{"component": {"id": "a"'),
        ("list--a.json", "[1, 2]"),
        ("noid--a.json", '{"component": {"name": "x"}}'),
        ("skip--a.txt", "ignored"),
    ]
    df = spark.createDataFrame([(n, T0, b) for n, b in bodies], "file_name string, stored_at timestamp, body string")
    got = {r.file_name: r.reason for r in details.quarantine(details.parse_documents(df)).collect()}
    assert got == {"empty--a.json": "empty", "cut--a.json": "not JSON", "list--a.json": "not an object", "noid--a.json": "no component id"}
