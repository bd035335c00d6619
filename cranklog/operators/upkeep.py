"""What parts cost, and when the installed ones are due.

Both reports start from the summary rows of the runs that fleet reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.functions import scaled


def parts_cost(summary: DataFrame, purchases: DataFrame) -> DataFrame:
    """Spend per account, bike, type and currency, and the cost per kilometre of
    the retired components.  Refunds are negative; purchases without a price or
    currency, or of components that aren't listed, are left out."""
    priced = purchases.where("price_cents IS NOT NULL AND currency IS NOT NULL")
    paid = priced.groupBy(F.col("component_id").alias("id"), "currency").agg(F.sum("price_cents").alias("cents"))
    worn = F.when((F.col("status") == "retired") & F.col("km_c").isNotNull(), F.struct("km_c", "cents"))
    totals = (
        summary.join(paid, "id")
        .withColumn("worn", worn)
        .groupBy("user_id", "bike_id", "type", "currency")
        .agg(
            F.count(F.lit(1)).alias("components"),
            F.sum("cents").alias("cents"),
            F.coalesce(F.sum("worn.km_c"), F.lit(0)).alias("km_c"),
            F.sum("worn.cents").alias("worn_cents"),
        )
    )
    return totals.select(
        "user_id",
        "bike_id",
        "type",
        "currency",
        "components",
        (F.col("cents") / 100.0).alias("spend"),
        (F.col("km_c") / 100.0).alias("retired_km"),
        # Both are hundredths, so their ratio is the price of a kilometre.
        F.when(F.col("km_c") != 0, F.col("worn_cents").cast("double") / F.col("km_c").cast("double")).alias("cost_per_km"),
    )


def maintenance_plan(summary: DataFrame, lifetime: DataFrame, growth: DataFrame) -> DataFrame:
    """How far each installed component is from the distance at which its type
    retires, and in how many days it gets there.

    The distance is the average of the type on the same bike (basis 'bike'), else
    that of the whole fleet ('fleet'), else unknown ('none').  ``growth`` tells how
    far bikes were ridden since the run before.
    """
    by_bike = lifetime.where("bike_id IS NOT NULL AND avg_km_at_retirement IS NOT NULL")
    by_bike = by_bike.select("user_id", "bike_id", F.col("type").alias("bike_type"), F.col("avg_km_at_retirement").alias("bike_km"))
    retired = summary.where("status = 'retired' AND km_c IS NOT NULL")
    by_type = retired.groupBy(F.col("type").alias("fleet_type")).agg((F.avg("km_c") / 100.0).alias("fleet_km"))
    pace = F.when(F.col("days") != 0, F.col("distance_km_delta") / F.col("days"))
    parts = summary.where("status = 'installed'").alias("s")
    same_bike = (F.col("s.user_id") == F.col("b.user_id")) & (F.col("s.bike_id") == F.col("b.bike_id")) & F.col("s.type").eqNullSafe(F.col("bike_type"))
    rows = parts.join(by_bike.alias("b"), same_bike, "left").join(by_type, F.col("s.type").eqNullSafe(F.col("fleet_type")), "left")
    rows = rows.select("s.*", "bike_km", "fleet_km").join(growth.select("run_id", "bike_id", pace.alias("km_per_day")), ["run_id", "bike_id"], "left")
    basis = F.when(F.col("bike_km").isNotNull(), "bike").when(F.col("fleet_km").isNotNull(), "fleet").otherwise("none")
    expected = rows.select(
        "run_id",
        F.col("id").alias("component_id"),
        "user_id",
        "bike_id",
        "type",
        scaled("km_c").alias("distance_km"),
        F.coalesce("bike_km", "fleet_km").alias("expected_km"),
        basis.alias("basis"),
        "km_per_day",
    )
    remaining = F.col("expected_km") - F.coalesce("distance_km", F.lit(0.0))
    days = F.when(F.col("km_per_day") > 0, remaining / F.col("km_per_day"))
    columns = ["run_id", "component_id", "user_id", "bike_id", "type", "distance_km", "expected_km", "basis"]
    return expected.select(*columns, remaining.alias("remaining_km"), "km_per_day", days.alias("days_left"))
