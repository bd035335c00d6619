"""Data-quality audits: repeated keys, dangling references, unreadable
timestamps, spelling variants and other signs of dirty input.

Audits report; only ``key_audit`` decides anything, by blocking the
publication of runs whose keys repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.functions import SENTINEL, fold_type, is_readable


def installed_ids(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """Distinct (run_id, id) of installed components, embedded or listed."""
    emb = landed_bikes.select("run_id", F.explode("components.id").alias("id"))
    lst = landed_components.where(F.col("list") == "installed").select("run_id", "id")
    return emb.unionByName(lst).distinct()


def key_audit(landed_bikes: DataFrame, landed_components: DataFrame, installations: DataFrame) -> DataFrame:
    """Ids that repeat in the keyed tables, with their occurrence counts.

    'bikes': a bike id at two or more positions of a run's list.
    'components': an id with two or more rows in a run's components table,
    where all installed copies of an id make one row.  'installations' (run
    NULL): an installation id on two or more stored rows.
    """
    bikes = (
        landed_bikes.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit("bikes").alias("table_name"), "run_id", "id", "occurrences")
    )
    inactive = landed_components.where(F.col("list").isin("retired", "not_installed")).select("run_id", "id")
    rows = installed_ids(landed_bikes, landed_components).unionByName(inactive)
    comps = (
        rows.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit("components").alias("table_name"), "run_id", "id", "occurrences")
    )
    inst = (
        installations.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit("installations").alias("table_name"), F.lit(None).cast("long").alias("run_id"), "id", "occurrences")
    )
    return bikes.unionByName(comps).unionByName(inst)


def failing_runs(audit: DataFrame) -> DataFrame:
    """run_id of runs with a repeated bike or component id."""
    return audit.where(F.col("table_name").isin("bikes", "components")).select("run_id").distinct()


def orphan_audit(
    bikes: DataFrame,
    bike_usage: DataFrame,
    bike_strava: DataFrame,
    components: DataFrame,
    usage: DataFrame,
    installations: DataFrame,
) -> DataFrame:
    """Foreign-key values without a matching row, for the seven declared links.

    Per run for the five links inside one run's tables; over all data (run
    NULL) for the two links of the shared installations table.  Only non-NULL
    values are checked and nothing is rejected.
    """
    bike_keys = bikes.select("run_id", F.col("id").alias("value")).distinct()
    comp_keys = components.select("run_id", F.col("id").alias("value")).distinct()

    def per_run(name: str, df: DataFrame, col: str, keys: DataFrame) -> DataFrame:
        refs = df.where(F.col(col).isNotNull()).select("run_id", F.col(col).alias("value"))
        missing = refs.join(keys, ["run_id", "value"], "left_anti")
        return missing.groupBy("run_id", "value").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("fk"), "run_id", "value", "rows")

    def overall(name: str, col: str, keys: DataFrame) -> DataFrame:
        refs = installations.where(F.col(col).isNotNull()).select(F.col(col).alias("value"))
        missing = refs.join(keys.select("value").distinct(), "value", "left_anti")
        return missing.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("fk"), F.lit(None).cast("long").alias("run_id"), "value", "rows"
        )

    parts = [
        per_run("bike_usage.bike_id", bike_usage, "bike_id", bike_keys),
        per_run("bike_strava.bike_id", bike_strava, "bike_id", bike_keys),
        per_run("components.bike_id", components, "bike_id", bike_keys),
        per_run("components.parent_component_id", components, "parent_component_id", comp_keys),
        per_run("component_usage.component_id", usage, "component_id", comp_keys),
        overall("installations.component_id", "component_id", comp_keys),
        overall("installations.bike_id", "bike_id", bike_keys),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timestamp_audit(bike_records: DataFrame, component_records: DataFrame, elements: DataFrame) -> DataFrame:
    """Missing, unset, readable and unreadable values of every text timestamp
    column (all stored rows, copies included)."""
    cols = [
        ("bike_records", "retired_at", bike_records.select(F.col("retired_at").alias("v"))),
        ("component_records", "retired_at", component_records.select(F.col("retired_at").alias("v"))),
        ("installations", "added_at", elements.select(F.col("added_at").alias("v"))),
        ("installations", "removed_at", elements.select(F.col("removed_at").alias("v"))),
    ]
    out = None
    for table, column, df in cols:
        v = F.col("v")
        agg = df.agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(v.isNull()).alias("nulls"),
            F.count_if(v == SENTINEL).alias("sentinels"),
            F.count_if((v != SENTINEL) & is_readable(v)).alias("readable"),
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "total",
            "nulls",
            "sentinels",
            "readable",
            (F.col("total") - F.col("nulls") - F.col("sentinels") - F.col("readable")).alias("unreadable"),
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def type_variants(component_records: DataFrame) -> DataFrame:
    """Raw type texts that fold to the same word, with their row counts."""
    per = component_records.groupBy("type").agg(F.count(F.lit(1)).alias("rows")).withColumn("folded", fold_type("type"))
    multi = per.groupBy("folded").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return per.join(multi, "folded", "left_semi").select("folded", "type", "rows")


def namesake_bikes(bikes: DataFrame) -> DataFrame:
    """(user_id, name) shared by two or more distinct bike ids."""
    return (
        bikes.groupBy("user_id", "name")
        .agg(F.count_distinct("id").alias("bikes"))
        .where(F.col("bikes") >= 2)
    )


def embedded_drift(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """Installed components whose first embedded copy differs from their
    lowest-position installed-list copy in the same run, with the sorted names
    of the differing fields."""
    fields = ["name", "type", "notes", "retired_at", "usage", "initial_usage"]
    emb = (
        landed_bikes.select("run_id", "position", F.posexplode("components").alias("ordinal", "c"))
        .groupBy("run_id", F.col("c.id").alias("id"))
        .agg(F.min_by(F.col("c"), F.struct("position", "ordinal")).alias("e"))
    )
    lst = (
        landed_components.where(F.col("list") == "installed")
        .groupBy("run_id", "id")
        .agg(F.min_by(F.struct(*fields), F.col("position")).alias("l"))
    )
    j = emb.join(lst, ["run_id", "id"])
    diffs = F.array(*[F.when(~F.col(f"e.{f}").eqNullSafe(F.col(f"l.{f}")), F.lit(f)) for f in fields])
    out = j.select("run_id", "id", F.array_sort(F.filter(diffs, lambda x: x.isNotNull())).alias("fields"))
    return out.where(F.size("fields") > 0)


def default_bike_audit(bikes: DataFrame, landed_bikes: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose bikes list does not have exactly one default bike."""
    per = landed_bikes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bikes"), F.count_if(F.col("default") == F.lit(True)).alias("defaults")
    )
    return per.where(F.col("defaults") != 1).join(runs.select("run_id", "user_id"), "run_id").select("run_id", "user_id", "bikes", "defaults")


def strava_shared(bike_strava: DataFrame, bikes: DataFrame) -> DataFrame:
    """Linked activity-service ids attached to two or more distinct bikes."""
    owners = bikes.select("run_id", "position", "user_id")
    s = bike_strava.where(F.col("strava_id").isNotNull()).join(owners, ["run_id", "position"])
    return (
        s.groupBy("strava_id")
        .agg(F.count_distinct("bike_id").alias("bikes"), F.count_distinct("user_id").alias("accounts"))
        .where(F.col("bikes") >= 2)
    )


def detail_conflicts(stored: DataFrame) -> DataFrame:
    """Components with two or more stored detail files."""
    return (
        stored.groupBy("component_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.array_sort(F.collect_set("stored_type")).alias("types"),
            F.max(~F.col("retired")).alias("has_active"),
            F.max(F.col("retired")).alias("has_retired"),
        )
        .where(F.col("files") >= 2)
    )


def listed_ids(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """Distinct ids listed or embedded in any of the given runs."""
    emb = landed_bikes.select(F.explode("components.id").alias("id"))
    return emb.unionByName(landed_components.select("id")).distinct()


def stale_details(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """Stored files of components that no complete run lists any more."""
    return stored.join(listed.select(F.col("id").alias("component_id")), "component_id", "left_anti").select(
        "file_name", "component_id", "stored_at"
    )
