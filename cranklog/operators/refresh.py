"""Incremental refresh of stored component detail documents.

The stored state is the set of detail files: one per component, marked
retired by a ``--RETIRED`` suffix.  Each account's latest run decides, per
listed component, whether its stored detail is skipped or fetched again.
An outside fetcher lands component and installation payloads; a component is
replaced only once both of its payloads arrived, and until then its old
files stay.  The new state is written as a new version, never over the one
being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.functions import safe_type
from cranklog.operators.runs import is_complete, list_rank

RETIRED, ACTIVE = "retired", "active"


def latest_run_per_account(fetch_runs: DataFrame) -> DataFrame:
    """Each account's latest run (started_at, ties larger run_id), with a
    flag telling whether it is complete."""
    latest = fetch_runs.groupBy("user_id").agg(
        F.max_by(F.struct("run_id", "started_at", is_complete().alias("complete")), F.struct("started_at", "run_id")).alias("r")
    )
    return latest.select("user_id", "r.run_id", "r.started_at", "r.complete")


def stored_flags(stored: DataFrame) -> DataFrame:
    """Per component id: whether an active and whether a retired file is stored."""
    return stored.groupBy("component_id").agg(
        F.max(~F.col("retired")).alias("has_active"), F.max(F.col("retired")).alias("has_retired")
    )


def planned_ids(fetch_runs: DataFrame, landed_components: DataFrame) -> DataFrame:
    """Listed ids of each account's latest complete run: the winning list and
    the type of that list's lowest position."""
    latest = latest_run_per_account(fetch_runs).where(F.col("complete")).select("run_id", "user_id")
    rows = landed_components.join(latest.select("run_id"), "run_id", "left_semi")
    picked = rows.groupBy("run_id", "id").agg(
        F.min_by(F.struct("list", "type"), F.struct(list_rank().alias("rank"), F.col("position"))).alias("w")
    )
    return picked.join(latest, "run_id").select(
        "run_id", "user_id", F.col("id").alias("component_id"), "w.list", "w.type", safe_type("w.type").alias("safe_type")
    )


def refresh_plan(planned: DataFrame, stored: DataFrame) -> DataFrame:
    """Action per planned component: skip, retire, reactivate, update or insert."""
    flags = stored_flags(stored)
    j = planned.join(flags, "component_id", "left")
    ret = F.coalesce(F.col("has_retired"), F.lit(False))
    act = F.coalesce(F.col("has_active"), F.lit(False))
    listed_retired = F.col("list") == "retired"
    action = (
        F.when(listed_retired & ret, F.lit("skip"))
        .when(listed_retired & act, F.lit("retire"))
        .when(listed_retired, F.lit("insert"))
        .when(ret, F.lit("reactivate"))
        .when(act, F.lit("update"))
        .otherwise(F.lit("insert"))
    )
    return j.select("run_id", "user_id", "component_id", "list", "type", "safe_type", action.alias("action"), act.alias("had_active"))


def latest_ok(payloads: DataFrame, value: str) -> DataFrame:
    """Per (run_id, component_id): the status-200 payload with the latest
    received_at (ties: larger fetch_id) whose ``value`` is present."""
    ok = payloads.where((F.col("status") == 200) & F.col(value).isNotNull())
    return ok.groupBy("run_id", "component_id").agg(
        F.max_by(F.struct("fetch_id", "received_at", value), F.struct("received_at", "fetch_id")).alias("p")
    ).select("run_id", "component_id", "p.fetch_id", "p.received_at", F.col(f"p.{value}").alias(value))


def paired_payloads(component_payloads: DataFrame, installation_payloads: DataFrame) -> DataFrame:
    """Components whose component and installations payloads both arrived."""
    c = latest_ok(component_payloads, "body").select(
        "run_id", "component_id", F.col("fetch_id").alias("component_fetch_id"), F.col("received_at").alias("component_received_at"), "body"
    )
    i = latest_ok(installation_payloads, "installations").select(
        "run_id",
        "component_id",
        F.col("fetch_id").alias("installations_fetch_id"),
        F.col("received_at").alias("installations_received_at"),
        "installations",
    )
    return c.join(i, ["run_id", "component_id"])


def pair_details(pairs: DataFrame) -> DataFrame:
    """The published view of payload pairs."""
    return pairs.select(
        "run_id",
        "component_id",
        "component_fetch_id",
        "installations_fetch_id",
        "component_received_at",
        "installations_received_at",
        F.size("installations").cast("int").alias("installation_count"),
        F.col("body.name").alias("name"),
        F.col("body.type").alias("type"),
        F.col("body.retired_at").alias("retired_at"),
    )


def apply_refresh(stored: DataFrame, plan: DataFrame, pairs: DataFrame) -> DataFrame:
    """The stored state after the refresh, as detail-file rows plus
    (component_id, retired, source, run_id).

    A fetched component with a payload pair loses all its old files and gets
    one new file named by id, sanitised listed type and retired flag, whose
    body is the new detail document.  Every other file stays.
    """
    fetched = plan.where(F.col("action") != "skip").join(pairs, ["run_id", "component_id"])
    retired = F.col("list") == "retired"
    name = F.concat(F.col("component_id"), F.lit("--"), F.col("safe_type"), F.when(retired, F.lit("--RETIRED")).otherwise(F.lit("")), F.lit(".json"))
    doc = F.to_json(F.struct(F.col("body").alias("component"), F.col("installations").alias("installations")))
    new_files = fetched.select(
        name.alias("file_name"),
        F.greatest("component_received_at", "installations_received_at").alias("stored_at"),
        doc.alias("body"),
        "component_id",
        retired.alias("retired"),
        F.lit("fetched").alias("source"),
        "run_id",
    )
    kept = stored.join(fetched.select("component_id"), "component_id", "left_anti").select(
        "file_name", "stored_at", "body", "component_id", "retired", F.lit("stored").alias("source"), F.lit(None).cast("long").alias("run_id")
    )
    return kept.unionByName(new_files)


def refresh_stats(plan: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per planned run: planned, downloaded, updated, skipped and failed counts."""
    have = pairs.select("run_id", "component_id", F.lit(True).alias("paired"))
    j = plan.join(have, ["run_id", "component_id"], "left")
    skip = F.col("action") == "skip"
    paired = F.coalesce(F.col("paired"), F.lit(False))
    return j.groupBy("run_id", "user_id").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(~skip & paired).alias("downloaded"),
        F.count_if(F.col("list").isin("installed", "not_installed") & F.col("had_active")).alias("updated"),
        F.count_if(skip).alias("skipped"),
        F.count_if(~skip & ~paired).alias("failed"),
    )


def fetch_outcomes(component_payloads: DataFrame, installation_payloads: DataFrame) -> DataFrame:
    """Per run and payload kind: fetches, successes, failures, recoveries by a
    later successful retry, and components never fetched successfully."""
    rows = component_payloads.select("run_id", "component_id", "received_at", "status", F.lit("component").alias("kind")).unionByName(
        installation_payloads.select("run_id", "component_id", "received_at", "status", F.lit("installations").alias("kind"))
    )
    ok = F.col("status") == 200
    per = rows.groupBy("run_id", "kind", "component_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.min(F.when(~ok, F.col("received_at"))).alias("first_fail"),
        F.max(F.when(ok, F.col("received_at"))).alias("last_ok"),
    )
    return per.groupBy("run_id", "kind").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("ok").alias("ok"),
        (F.sum("fetches") - F.sum("ok")).alias("failed"),
        F.count(F.lit(1)).alias("components"),
        F.count_if(F.col("first_fail").isNotNull() & (F.col("last_ok") > F.col("first_fail"))).alias("recovered"),
        F.count_if(F.col("ok") == 0).alias("never_ok"),
    )
