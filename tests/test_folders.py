"""Download folders are converted like complete runs, or not at all.

The folders' texts are made up for the test, including the broken ones.
"""

from __future__ import annotations

import json

import pytest

from cranklog import jobs
from cranklog.operators import normalize
from cranklog.session import prepare
from cranklog.sources.folders import folder_items, folder_records, open_values

COLUMNS = "folder_id long, bikes string, components_retired string, components_notinstalled string, components_installed string"
PART = {"id": "c", "name": "n", "type": "chain", "user_id": "u"}
BIKE = {"id": "b", "name": "n", "user_id": "u"}


def test_records_and_faults(spark):
    def text(*items):
        return json.dumps(items)

    embedded = BIKE | {"components": [PART | {"usage": {"distance": None}}]}
    folders = [
        (1, text(embedded), None, "[]", text(PART | {"usage": {"distance": 5}, "initial_usage": {}})),
        (2, '[{"id": "b"', None, None, None),
        (3, text(BIKE, 7), None, None, None),
        (4, None, text(PART | {"type": None}), None, None),
        (5, text(BIKE | {"components": [{"id": "c"}]}), None, None, None),
        (6, None, None, None, None),
        (7, "", None, None, None),
    ]
    bikes, parts, faults = folder_records(folder_items(spark.createDataFrame(folders, COLUMNS)))
    assert {r.run_id for r in faults.collect()} == {2, 3, 4, 5, 7}
    usage = normalize.component_usage(bikes.where("run_id = 1"), parts.where("run_id = 1"), any_key=True)
    # The embedded copy has a usage object, so the list's does not replace it.
    assert [(r.component_id, r.usage_type, r.distance) for r in usage.collect()] == [("c", "current", None)]


def test_every_key_is_kept(spark):
    first = PART | {"usage": {"distance": 5, "watts": None}, "initial_usage": {}}
    bike = BIKE | {"usage": {"rides": 1, "Zonen": {"a": [1, 2]}, "a.b": "x"}, "strava_bike": None, "components": [first, first | {"usage": {"distance": 6}}]}
    again = PART | {"usage": {"distance": 7}, "initial_usage": {"new": True}}
    retired = PART | {"id": "r", "usage": None, "initial_usage": {"distance": 1.5}}
    folder = (9, json.dumps([bike, BIKE | {"id": "b2", "usage": {}, "strava_bike": {"strava_id": "s"}}]), json.dumps([retired]), None, json.dumps([again]))
    found = open_values(folder_items(spark.createDataFrame([folder], COLUMNS))).collect()
    assert {tuple(r)[1:5]: json.loads(r.value) for r in found} == {
        ("bike_usage", "b", None, "rides"): 1,
        ("bike_usage", "b", None, "Zonen"): {"a": [1, 2]},
        ("bike_usage", "b", None, "a.b"): "x",
        ("bike_strava", "b2", None, "strava_id"): "s",
        ("component_usage", "c", "current", "distance"): 5,
        ("component_usage", "c", "current", "watts"): None,
        ("component_usage", "c", "initial", "new"): True,
        ("component_usage", "r", "initial", "distance"): 1.5,
    }
    assert len(found) == 8


def test_folder_given_by_its_path(spark, tmp_path):
    source = tmp_path / "download"
    (source / "component_details").mkdir(parents=True)
    parts = [PART | {"id": f"c{i}", "type": kind, "usage": {"distance": 2000.0 * i}} for i, kind in enumerate(["chain", "tire", "tire"])]
    (source / "bikes.json").write_text(json.dumps([BIKE]))
    (source / "components-retired.json").write_text(json.dumps(parts))
    # A repeated key is valid JSON; its last value counts.
    installation = '{"component_id": "c1", "target_type": "bike", "bike_id": "x", "bike_id": "b", "added_at": "2024-01-01T00:00:00Z"}'
    (source / "component_details" / "c1--tire.json").write_text('{"component": {"id": "c1"}, "installations": [' + installation + "]}")
    summary, report = jobs.convert_folder(spark, str(source), str(tmp_path / "out"))
    assert [r.id for r in summary.collect()] == ["c1", "c0", "c2"]
    assert [(r.bike, r.type, r.retired_count) for r in report.collect()] == [(None, "chain", 1), (None, "tire", 1), ("n", "tire", 1)]
    assert spark.read.parquet(str(tmp_path / "out" / "bikes")).count() == 1

    (source / "bikes.json").write_text("[")
    with pytest.raises(ValueError, match="not an array"):
        jobs.convert_folder(spark, str(source), str(tmp_path / "other"))


def test_repeated_json_keys_are_read(spark):
    prepare(spark)
    assert spark.sql("""SELECT to_json(parse_json('{"a": 1, "a": 2}'))""").first()[0] == '{"a":2}'
