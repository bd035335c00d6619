"""The hand-derived golden case, from JSON snapshot files to both reports.

All records below are made up for the test.  They exercise first-wins
usage, depth-first bike resolution through a removed installation, a
two-component loop, an empty usage object and the retirement cadence.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cranklog import jobs
from cranklog.schemas import COMPONENT_PAYLOADS, INSTALLATION_PAYLOADS
from cranklog.sources import read_detail_folder, read_snapshot_folder

ZERO = "0001-01-01T00:00:00Z"


def usage(r, d, t, e):
    return {"rides": r, "distance": d, "moving_time": t, "elevation_gain": e}


def comp(cid, name, ctype, retired_at=ZERO, use=None, initial=None):
    c = {"id": cid, "name": name, "type": ctype, "user_id": "u1", "retired_at": retired_at}
    if use is not None:
        c["usage"] = use
    if initial is not None:
        c["initial_usage"] = initial
    return c


def inst(iid, cid, ttype, target, bike, added, removed=ZERO):
    return {
        "id": iid, "user_id": "u1", "component_id": cid, "target_type": ttype, "target_id": target,
        "bike_id": bike, "added_at": added, "removed_at": removed,
        "ride_tags": [], "included_ride_tags": [], "excluded_ride_tags": [],
    }


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    src = tmp_path_factory.mktemp("golden-json")
    bikes = [
        {"id": "b1", "name": "Road", "user_id": "u1", "default": True, "usage": usage(100, 9000000.0, 1080000, 50000.0),
         "strava_bike": {"strava_id": "s1", "brand_name": "Acme", "model_name": "R1"},
         "components": [comp("c1", "Chain C", "chain", use=usage(10, 500000.0, 72000, 4000.0))]},
        {"id": "b2", "name": "Gravel", "user_id": "u1", "retired_at": ZERO, "usage": {}, "strava_bike": None},
    ]
    installed = [
        comp("c1", "Ignored", "chain", use=usage(99, 1.0, 1, 1.0), initial=usage(2, 100000.0, 7200, 500.0)),
        comp("c2", "Wheel", "wheel", use=usage(40, 2000000.0, 288000, 15000.0)),
        comp("c3", "Tyre", "tyre", use=usage(20, 1234560.0, 5400, 900.0), initial={}),
    ]
    retired = [
        comp("c4", "Chain A", "chain", "2022-01-01T00:00:00Z", usage(50, 3000000.0, 360000, 20000.0)),
        comp("c5", "Chain B", "chain", "2023-07-02T12:00:00Z", usage(61, 4000500.0, 540000, 30000.0)),
    ]
    not_installed = [comp("c6", "Hub X", "hub"), comp("c7", "Hub Y", "hub")]
    (src / "bikes.json").write_text(json.dumps(bikes))
    (src / "components-installed.json").write_text(json.dumps(installed))
    (src / "components-retired.json").write_text(json.dumps(retired))
    (src / "components-notinstalled.json").write_text(json.dumps(not_installed))
    details = src / "component_details"
    details.mkdir()
    day = "T00:00:00Z"
    files = {
        "c1--chain.json": ("c1", [inst("i1", "c1", "bike", "b1", "b1", "2023-07-03" + day)]),
        "c2--wheel.json": ("c2", [inst("i2", "c2", "bike", "b2", "b2", "2021-03-01" + day, "2022-03-01" + day),
                                  inst("i3", "c2", "bike", "b1", "b1", "2022-03-02" + day)]),
        "c3--tyre.json": ("c3", [inst("i4", "c3", "component", "c2", "", ZERO)]),
        "c4--chain--RETIRED.json": ("c4", [inst("i5", "c4", "bike", "b1", "b1", "2021-01-01" + day, "2022-01-01" + day)]),
        "c5--chain--RETIRED.json": ("c5", [inst("i6", "c5", "bike", "b1", "b1", "2022-01-02" + day, "2023-07-02" + day)]),
        "c6--hub.json": ("c6", [inst("i7", "c6", "component", "c7", "", ZERO)]),
        "c7--hub.json": ("c7", [inst("i8", "c7", "component", "c6", "", ZERO)]),
    }
    for name, (cid, items) in files.items():
        (details / name).write_text(json.dumps({"component": {"id": cid}, "installations": items}, indent=2))

    runs, bike_records, component_records = read_snapshot_folder(spark, str(src), 1, "u1", "2024-01-01T00:00:00Z")
    detail_files = read_detail_folder(spark, str(details))
    root = tmp_path_factory.mktemp("golden-tables")
    runs.write.parquet(str(root / "fetch_runs.parquet"))
    bike_records.write.parquet(str(root / "bike_records.parquet"))
    component_records.write.parquet(str(root / "component_records.parquet"))
    detail_files.write.parquet(str(root / "detail_files.parquet"))
    spark.createDataFrame([], COMPONENT_PAYLOADS).write.parquet(str(root / "component_payloads.parquet"))
    spark.createDataFrame([], INSTALLATION_PAYLOADS).write.parquet(str(root / "installation_payloads.parquet"))
    return str(root)


def test_row_counts(spark, golden_root):
    counts = {r.table_name: r.rows for r in jobs.load_counts_job(spark, golden_root).collect()}
    assert counts == {
        "bikes": 2, "bike_usage": 1, "bike_strava": 1, "components": 7, "component_usage": 6,
        "installations": 8, "details": 7,
    }


def test_components_bike_and_parent(spark, golden_root):
    rows = {r.id: (r.status, r.bike_id, r.parent_component_id) for r in jobs.components_job(spark, golden_root).collect()}
    assert rows == {
        "c1": ("installed", "b1", None),
        "c2": ("installed", "b2", None),
        "c3": ("installed", "b2", "c2"),
        "c4": ("retired", "b1", None),
        "c5": ("retired", "b1", None),
        "c6": ("not_installed", None, "c7"),
        "c7": ("not_installed", None, "c6"),
    }


def test_component_summary(spark, golden_root):
    got = {
        r.id: (r.name, r.status, r.bike, r.added_at.date().isoformat() if r.added_at else None, r.rides, r.distance_km, r.moving_time_hours)
        for r in jobs.component_summary_job(spark, golden_root).collect()
    }
    assert got == {
        "c1": ("Chain C", "installed", "Road", "2023-07-03", 10, 500.0, 20.0),
        "c5": ("Chain B", "retired", "Road", "2022-01-02", 61, 4000.5, 150.0),
        "c2": ("Wheel", "installed", "Gravel", "2021-03-01", 40, 2000.0, 80.0),
        "c4": ("Chain A", "retired", "Road", "2021-01-01", 50, 3000.0, 100.0),
        "c3": ("Tyre", "installed", "Gravel", None, 20, 1234.56, 1.5),
        "c6": ("Hub X", "not_installed", None, None, None, None, None),
        "c7": ("Hub Y", "not_installed", None, None, None, None, None),
    }


def test_lifetime_analysis(spark, golden_root):
    rows = jobs.lifetime_analysis_job(spark, golden_root).drop("run_id").collect()
    got = {(r.bike, r.type): r for r in rows}
    assert set(got) == {(None, "hub"), ("Gravel", "tyre"), ("Gravel", "wheel"), ("Road", "chain")}
    hub = got[(None, "hub")]
    assert (hub.total_components, hub.currently_installed, hub.retired_count, hub.inventory_count) == (2, 0, 0, 2)
    assert hub.avg_km_at_retirement is None and hub.components_with_retirement_dates == 0
    tyre = got[("Gravel", "tyre")]
    assert (tyre.avg_km_currently_installed, tyre.avg_hours_currently_installed, tyre.avg_rides_currently_installed) == (1234.56, 1.5, 20.0)
    chain = got[("Road", "chain")]
    assert (chain.total_components, chain.currently_installed, chain.retired_count, chain.inventory_count) == (3, 1, 2, 0)
    assert (chain.avg_km_at_retirement, chain.min_km_at_retirement, chain.max_km_at_retirement) == (3500.25, 3000.0, 4000.5)
    assert (chain.avg_hours_at_retirement, chain.avg_rides_at_retirement) == (125.0, 56.0)
    assert (chain.avg_km_currently_installed, chain.avg_hours_currently_installed, chain.avg_rides_currently_installed) == (500.0, 20.0, 10.0)
    assert (chain.earliest_retirement.isoformat(), chain.latest_retirement.isoformat()) == ("2022-01-01", "2023-07-02")
    assert chain.components_with_retirement_dates == 2
    assert chain.avg_years_between_replacements == 1.5


def test_published_report_equals_computed(spark, golden_root):
    published = jobs.convert_runs_job(spark, golden_root)
    computed = jobs.lifetime_analysis_job(spark, golden_root)
    assert sorted(map(tuple, published.collect()), key=repr) == sorted(map(tuple, computed.select(*published.columns).collect()), key=repr)


def test_usage_precedence(spark, golden_root):
    rows = {(r.component_id, r.usage_type): r.rides for r in jobs.component_usage_job(spark, golden_root).collect()}
    assert rows == {("c1", "current"): 10, ("c1", "initial"): 2, ("c2", "current"): 40, ("c3", "current"): 20, ("c4", "current"): 50, ("c5", "current"): 61}


def test_bikes_defaults(spark, golden_root):
    rows = {r.id: (r.default, r.retired_at) for r in jobs.bikes_job(spark, golden_root).collect()}
    assert rows == {"b1": (True, None), "b2": (False, ZERO)}
    assert jobs.bike_usage_job(spark, golden_root).select(F.col("bike_id")).collect()[0].bike_id == "b1"


def test_snapshot_round_trip(spark, golden_root, tmp_path):
    from cranklog.sources import read_snapshot, write_snapshot

    records = spark.read.parquet(f"{golden_root}/component_records.parquet")
    path = str(tmp_path / "snap")
    write_snapshot(records, path)
    back = read_snapshot(spark, path, records.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, records.collect()), key=repr)


def test_facets_with_filter(spark, golden_root):
    from cranklog.operators import reports

    comps = jobs.components_job(spark, golden_root)
    got = {(r.column_name, r.value): r.n for r in reports.facet_counts(comps, ["type"], F.col("status") == "retired").collect()}
    assert got == {("type", "chain"): 2}
