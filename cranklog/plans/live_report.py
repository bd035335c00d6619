"""Keep the fleet's lifetime report stored, and bring it up to date with runs.

An account's part of the report comes from one run only, the latest sound one.
So a newer run doesn't have to be added to what is stored: it replaces all groups
of its account.  That takes back everything the former run contributed, minima,
maxima and dates included, and leaves the groups of other accounts alone.

Each update writes one version folder with the accounts whose run changed and
their groups.  Readers take every account from its newest version.  A version
counts once its marker is there, and a run that isn't newer than the stored one
changes nothing, so an update can be stopped and repeated at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cranklog.plans import storage

ACCOUNTS = "user_id string, run_id long, started_at timestamp"


def stored_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The run each account's groups come from, and the version that has them."""
    rows = storage.read_parts(spark, root, "accounts", ACCOUNTS)
    newest = rows.groupBy("user_id").agg(F.max_by(F.struct("run_id", "started_at", "v"), "v").alias("a"))
    return newest.select("user_id", "a.*")


def read_report(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The report over all runs applied so far."""
    groups = storage.read_parts(spark, root, "groups", schema)
    return groups.join(stored_accounts(spark, root).select("user_id", "v"), ["user_id", "v"], "left_semi").drop("v")


def apply_runs(spark: SparkSession, root: str, fetch_runs: DataFrame, report: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Bring the stored report up to date with newly landed runs.

    ``report(fetch_runs)`` gives, for these runs alone, the chosen run of each
    account (user_id, run_id, started_at) and the report over the chosen runs.
    """
    stored = stored_accounts(spark, root).select("user_id", F.struct("started_at", "run_id").alias("stored"))
    newer = F.col("stored").isNull() | (F.struct("started_at", "run_id") > F.col("stored"))
    fresh = fetch_runs.join(stored, "user_id", "left").where(newer).drop("stored").checkpoint(eager=True)
    if fresh.isEmpty():
        return
    chosen, groups = report(fresh)
    if chosen.isEmpty():
        return
    path = f"{root}/v={storage.next_version(spark, root)}"
    groups.write.parquet(f"{path}/groups")
    chosen.select("user_id", "run_id", "started_at").write.parquet(f"{path}/accounts")
    storage.mark_complete(spark, path)
