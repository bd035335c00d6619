"""Normalise download runs into the bikes and components tables.

Every function takes landed rows of complete runs (see ``runs``) and keeps
``run_id``, so one pass builds the tables of all runs at once; each run's
tables are the rows with its ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.functions import non_empty, null_sentinel
from cranklog.schemas import STRAVA_FIELDS, USAGE_FIELDS

EMBEDDED, INSTALLED = "embedded", "installed"


def bikes(landed: DataFrame) -> DataFrame:
    """The bikes table: seven bike fields per list row; NULL default reads false;
    retired_at stays raw text, sentinel included."""
    return landed.select(
        "run_id",
        "position",
        "id",
        "name",
        "user_id",
        F.coalesce(F.col("default"), F.lit(False)).alias("default"),
        "picture_attachment_id",
        "picture_url",
        "retired_at",
    )


def bike_usage(landed: DataFrame, any_key: bool = False) -> DataFrame:
    """One row per bike with a non-empty usage object, its fields spread out."""
    return landed.where(non_empty("usage", USAGE_FIELDS, any_key)).select(
        "run_id", "position", F.col("id").alias("bike_id"), *[F.col(f"usage.{f}").alias(f) for f in USAGE_FIELDS]
    )


def bike_strava(landed: DataFrame, any_key: bool = False) -> DataFrame:
    """One row per bike with a non-empty linked-account object."""
    return landed.where(non_empty("strava_bike", STRAVA_FIELDS, any_key)).select(
        "run_id", "position", F.col("id").alias("bike_id"), *[F.col(f"strava_bike.{f}").alias(f) for f in STRAVA_FIELDS]
    )


def embedded_occurrences(landed: DataFrame) -> DataFrame:
    """Every component embedded in a bike, with the bike's position and id and
    the element's ordinal; all component fields kept as given."""
    return landed.select(
        "run_id",
        F.col("position").alias("bike_position"),
        F.col("id").alias("enclosing_bike_id"),
        F.posexplode("components").alias("ordinal", "c"),
    ).select("run_id", "bike_position", "ordinal", "enclosing_bike_id", "c.*")


def embedded_components(landed: DataFrame) -> DataFrame:
    """Embedded components as component rows: status installed on the enclosing
    bike, no parent, notes NULL read as '', sentinel retired_at as NULL."""
    occ = embedded_occurrences(landed)
    return occ.select(
        "run_id",
        "bike_position",
        "ordinal",
        "id",
        "name",
        "type",
        "user_id",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        F.lit("installed").alias("status"),
        F.col("enclosing_bike_id").alias("bike_id"),
        F.lit(None).cast("string").alias("parent_component_id"),
        null_sentinel("retired_at").alias("retired_at"),
    )


def listed_components(landed: DataFrame) -> DataFrame:
    """The three standalone lists in one shape; no deduplication by id."""
    return landed.select(
        "run_id",
        "list",
        "position",
        "id",
        "name",
        "type",
        "user_id",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        null_sentinel("retired_at").alias("retired_at"),
    )


def _installed_candidates(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """Installed occurrences in precedence order: embedded copies (bike position,
    then ordinal) before the installed list (position)."""
    fields = ["id", "name", "type", "user_id", "notes", "retired_at", "usage", "initial_usage"]
    emb = embedded_occurrences(landed_bikes).select(
        "run_id",
        F.struct(F.lit(0).alias("s"), F.col("bike_position").alias("p"), F.col("ordinal").alias("o")).alias("order"),
        F.lit(EMBEDDED).alias("source"),
        "enclosing_bike_id",
        *fields,
    )
    lst = landed_components.where(F.col("list") == INSTALLED).select(
        "run_id",
        F.struct(F.lit(1).alias("s"), F.col("position").alias("p"), F.lit(0).alias("o")).alias("order"),
        F.lit(INSTALLED).alias("source"),
        F.lit(None).cast("string").alias("enclosing_bike_id"),
        *fields,
    )
    return emb.unionByName(lst)


def installed_occurrences(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """First installed occurrence per (run_id, id), all fields kept."""
    cand = _installed_candidates(landed_bikes, landed_components)
    payload = [c for c in cand.columns if c not in ("run_id", "id", "order")]
    first = cand.groupBy("run_id", "id").agg(F.min_by(F.struct(*payload), F.col("order")).alias("f"))
    return first.select("run_id", "id", "f.*")


def installed_components(landed_bikes: DataFrame, landed_components: DataFrame) -> DataFrame:
    """One row per (run_id, id) of installed components; source tells which copy won."""
    occ = installed_occurrences(landed_bikes, landed_components)
    return occ.select(
        "run_id",
        "id",
        "source",
        "name",
        "type",
        "user_id",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        "retired_at",
    )


def _usage_rows(df: DataFrame, any_key: bool, id_col: str = "id") -> DataFrame:
    """Unpivot usage into 'current' and initial_usage into 'initial' rows,
    skipping NULL and empty objects."""
    pairs = F.array(
        F.struct(F.lit("current").alias("usage_type"), F.col("usage").alias("u")),
        F.struct(F.lit("initial").alias("usage_type"), F.col("initial_usage").alias("u")),
    )
    keep = [c for c in df.columns if c not in ("usage", "initial_usage")]
    rows = df.select(*keep, F.inline(pairs))
    return rows.where(non_empty("u", USAGE_FIELDS, any_key)).select(
        *[c for c in keep if c != id_col], F.col(id_col).alias("component_id"), "usage_type", *[F.col(f"u.{f}").alias(f) for f in USAGE_FIELDS]
    )


def component_usage(landed_bikes: DataFrame, landed_components: DataFrame, any_key: bool = False) -> DataFrame:
    """Current and initial usage rows per run and component.

    Among installed sources only the first embedded copy of an id counts, then
    installed-list rows by position; the first row per (id, usage_type) wins,
    so a list row can fill a type the embedded copy lacked.  Every retired and
    not-installed row adds its rows without deduplication.
    """
    cand = _installed_candidates(landed_bikes, landed_components)
    first_embedded = (
        cand.where(F.col("source") == EMBEDDED)
        .groupBy("run_id", "id")
        .agg(F.min_by(F.struct("order", "usage", "initial_usage"), F.col("order")).alias("f"))
        .select("run_id", "id", "f.*")
    )
    listed = cand.where(F.col("source") == INSTALLED).select("run_id", "id", "order", "usage", "initial_usage")
    installed_rows = _usage_rows(first_embedded.unionByName(listed), any_key)
    firsts = (
        installed_rows.groupBy("run_id", "component_id", "usage_type")
        .agg(F.min_by(F.struct(*USAGE_FIELDS), F.col("order")).alias("u"))
        .select("run_id", "component_id", "usage_type", *[F.col(f"u.{f}").alias(f) for f in USAGE_FIELDS])
    )
    inactive = _usage_rows(
        landed_components.where(F.col("list").isin("retired", "not_installed")).select("run_id", "id", "usage", "initial_usage"), any_key
    )
    return firsts.unionByName(inactive)


def components(
    landed_bikes: DataFrame,
    landed_components: DataFrame,
    resolved: DataFrame | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """The components table of every run.

    Installed components (first occurrence per id) get status installed; every
    retired and not-installed list row follows with its list as status.  An
    embedded winner sits on its enclosing bike with no parent; every other row
    takes its bike from ``resolved`` (component_id, bike_id) and its parent
    from ``parents`` (component_id, parent_component_id).  Without these two,
    both columns are NULL in such rows.
    """
    occ = installed_occurrences(landed_bikes, landed_components).select(
        "run_id", "id", "name", "type", "notes", "user_id", F.lit("installed").alias("status"), "enclosing_bike_id", "source", "retired_at"
    )
    inactive = landed_components.where(F.col("list").isin("retired", "not_installed")).select(
        "run_id",
        "id",
        "name",
        "type",
        "notes",
        "user_id",
        F.col("list").alias("status"),
        F.lit(None).cast("string").alias("enclosing_bike_id"),
        F.lit("listed").alias("source"),
        "retired_at",
    )
    rows = occ.unionByName(inactive)
    joined = rows
    for placed, column, name in ((resolved, "bike_id", "resolved_bike_id"), (parents, "parent_component_id", "first_parent_id")):
        if placed is None:
            joined = joined.withColumn(name, F.lit(None).cast("string"))
        else:
            joined = joined.join(placed.select(F.col("component_id").alias("id"), F.col(column).alias(name)), "id", "left")
    embedded = F.col("source") == EMBEDDED
    return joined.select(
        "run_id",
        "id",
        "name",
        "type",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        "user_id",
        "status",
        F.when(embedded, F.col("enclosing_bike_id")).otherwise(F.col("resolved_bike_id")).alias("bike_id"),
        F.when(embedded, F.lit(None).cast("string")).otherwise(F.col("first_parent_id")).alias("parent_component_id"),
        null_sentinel("retired_at").alias("retired_at"),
    )
