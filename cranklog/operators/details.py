"""Stored component detail documents.

A detail file holds ``{"component": {...}, "installations": [...]}``.  Bodies
are parsed once into Spark's variant type, which keeps the difference between
an absent key, an explicit null and an empty object; bodies that are empty,
not JSON, not an object, or without a component id are quarantined with
their file name instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.functions import null_sentinel
from cranklog.schemas import INSTALLATION_TEXT_FIELDS, TAG_FIELDS

RETIRED_SUFFIX = "--RETIRED.json"


def stored_files(detail_files: DataFrame) -> DataFrame:
    """Detail files that count as stored state: names ending in '.json'.

    Adds component_id (text before the first '--'), retired (name ends in
    '--RETIRED.json') and stored_type (between the first '--' and '.json',
    without a final '--RETIRED').
    """
    files = detail_files.where(F.col("file_name").endswith(".json"))
    retired = F.col("file_name").endswith(RETIRED_SUFFIX)
    rest = F.when(F.instr("file_name", "--") > 0, F.regexp_extract("file_name", r"(?s)^.*?--(.*)\.json$", 1))
    return files.select(
        "file_name",
        "stored_at",
        "body",
        F.substring_index("file_name", "--", 1).alias("component_id"),
        retired.alias("retired"),
        F.when(retired, F.regexp_replace(rest, "--RETIRED$", "")).otherwise(rest).alias("stored_type"),
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan gives fewer splits.

    JSON parsing is CPU-bound; a table stored as one large row group would
    otherwise be parsed by a single task.  Inputs already split finely are
    left as they are, so large tables pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def parse_documents(detail_files: DataFrame) -> DataFrame:
    """One row per stored '.json' file with its parsed body (variant ``doc``)
    and ``detail_component_id``; both NULL when the body is not a valid detail
    document."""
    files = spread(detail_files.where(F.col("file_name").endswith(".json")))
    doc = F.expr("try_parse_json(body)")
    parsed = files.select("file_name", "stored_at", F.trim(F.col("body")).alias("text"), doc.alias("doc"))
    cid = F.expr("try_variant_get(doc, '$.component.id', 'string')")
    reason = (
        F.when(cid.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("text") == "", F.lit("empty"))
        .when(F.col("doc").isNull(), F.lit("not JSON"))
        .when(~F.expr("schema_of_variant(doc)").startswith("OBJECT"), F.lit("not an object"))
        .otherwise(F.lit("no component id"))
    )
    return parsed.select(
        "file_name",
        "stored_at",
        F.when(cid.isNotNull(), F.col("doc")).alias("doc"),
        cid.alias("detail_component_id"),
        reason.alias("reason"),
    )


def quarantine(documents: DataFrame) -> DataFrame:
    """Stored '.json' files whose body is not a valid detail document, with
    the reason: empty, not JSON, not an object, or no component id."""
    return documents.where(F.col("detail_component_id").isNull()).select("file_name", "reason")


def installation_elements(documents: DataFrame) -> DataFrame:
    """Every installation element of valid documents, in array order, with its
    keys as text and each tag list both as an array and as JSON text
    ('[]' for an absent key, 'null' for an explicit null)."""
    valid = documents.where(F.col("detail_component_id").isNotNull())
    arr = F.expr("try_cast(variant_get(doc, '$.installations') AS ARRAY<VARIANT>)")
    el = valid.select("file_name", "detail_component_id", F.posexplode(arr).alias("ordinal", "e"))
    cols = [F.expr(f"try_variant_get(e, '$.{k}', 'string')").alias(k) for k in INSTALLATION_TEXT_FIELDS]
    tags = []
    for t in TAG_FIELDS:
        tags.append(F.expr(f"try_variant_get(e, '$.{t}', 'array<string>')").alias(t))
        raw = F.expr(f"variant_get(e, '$.{t}')")
        tags.append(F.when(raw.isNull(), F.lit("[]")).otherwise(F.to_json(raw)).alias(f"{t}_json"))
    return el.select("file_name", F.col("ordinal").cast("int").alias("ordinal"), "detail_component_id", *cols, *tags)


def parse_details(detail_files: DataFrame) -> DataFrame:
    """Installation elements of valid stored detail documents, one row per
    (file_name, ordinal), no deduplication across files."""
    el = installation_elements(parse_documents(detail_files))
    return el.select("file_name", "ordinal", "detail_component_id", *INSTALLATION_TEXT_FIELDS, *TAG_FIELDS)


def installations(elements: DataFrame) -> DataFrame:
    """The installations table from installation elements: empty bike ids and
    sentinel removal times become NULL, tag lists become JSON text; added_at
    stays raw."""
    return elements.select(
        "file_name",
        "ordinal",
        "id",
        "user_id",
        "component_id",
        "target_type",
        "target_id",
        F.when(F.col("bike_id") != "", F.col("bike_id")).alias("bike_id"),
        "added_at",
        null_sentinel("removed_at").alias("removed_at"),
        *[F.col(f"{t}_json").alias(t) for t in TAG_FIELDS],
    )


def installations_table(detail_files: DataFrame) -> DataFrame:
    """Installations of every valid stored detail document."""
    return installations(installation_elements(parse_documents(detail_files)))
