"""Declared schemas of the landed tables and of the JSON documents.

Usage and linked-account objects are open in the source service; callers
with extra keys can extend these structs and ``struct.*`` expansion carries
the extra fields through the normalising jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENTINEL = "0001-01-01T00:00:00Z"  # the service's "not set" timestamp

USAGE = T.StructType(
    [
        T.StructField("rides", T.LongType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("moving_time", T.LongType()),
        T.StructField("elevation_gain", T.DoubleType()),
    ]
)
USAGE_FIELDS = [f.name for f in USAGE.fields]

STRAVA = T.StructType(
    [
        T.StructField("strava_id", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
    ]
)
STRAVA_FIELDS = [f.name for f in STRAVA.fields]

COMPONENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("retired_at", T.StringType()),
        T.StructField("usage", USAGE),
        T.StructField("initial_usage", USAGE),
    ]
)

TAGS = T.ArrayType(T.StringType())
INSTALLATION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("component_id", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("bike_id", T.StringType()),
        T.StructField("added_at", T.StringType()),
        T.StructField("removed_at", T.StringType()),
        T.StructField("ride_tags", TAGS),
        T.StructField("included_ride_tags", TAGS),
        T.StructField("excluded_ride_tags", TAGS),
    ]
)
INSTALLATION_TEXT_FIELDS = [f.name for f in INSTALLATION.fields if f.dataType == T.StringType()]
TAG_FIELDS = ["ride_tags", "included_ride_tags", "excluded_ride_tags"]

BIKE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("default", T.BooleanType()),
        T.StructField("picture_attachment_id", T.StringType()),
        T.StructField("picture_url", T.StringType()),
        T.StructField("retired_at", T.StringType()),
        T.StructField("usage", USAGE),
        T.StructField("strava_bike", STRAVA),
        T.StructField("components", T.ArrayType(COMPONENT)),
    ]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("bikes_status", T.IntegerType()),
        T.StructField("retired_status", T.IntegerType()),
        T.StructField("not_installed_status", T.IntegerType()),
        T.StructField("installed_status", T.IntegerType()),
    ]
)

BIKE_RECORDS = T.StructType(
    [T.StructField("run_id", T.LongType(), False), T.StructField("position", T.IntegerType(), False)]
    + list(BIKE.fields)
)

COMPONENT_RECORDS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("list", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
    ]
    + list(COMPONENT.fields)
)

DETAIL_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("stored_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

COMPONENT_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("component_id", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("body", COMPONENT),
    ]
)

INSTALLATION_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("component_id", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("installations", T.ArrayType(INSTALLATION)),
    ]
)

TABLES = {
    "fetch_runs": FETCH_RUNS,
    "bike_records": BIKE_RECORDS,
    "component_records": COMPONENT_RECORDS,
    "detail_files": DETAIL_FILES,
    "component_payloads": COMPONENT_PAYLOADS,
    "installation_payloads": INSTALLATION_PAYLOADS,
}

# Lists of one run, in the order a later list wins over an earlier one when an
# id occurs in several: not installed beats installed beats retired.
LIST_NAMES = ["retired", "installed", "not_installed"]
