"""Lifecycle reports: the component summary, the lifetime analysis and the
fleet-level reports built on them.

All measures round half-up on exact integers (see ``functions.numbers``),
so a value rounded in the summary and averaged in a report gives the same
digits on any engine.  The lifetime measures are one aggregation, grouped by
whatever columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cranklog.functions import avg_half_up, half_up_div, hours_hundredths, instant, km_hundredths, scaled
from cranklog.functions.timestamps import days_between

MICROS_PER_YEAR = 31_557_600_000_000  # 365.25 days of 86,400 s, in microseconds


def first_installed(installations: DataFrame) -> DataFrame:
    """Earliest readable added_at instant per component; unset, empty and
    unreadable times are ignored."""
    t = installations.select("component_id", instant("added_at").alias("t")).where(
        F.col("t").isNotNull() & F.col("component_id").isNotNull()
    )
    return t.groupBy("component_id").agg(F.min("t").alias("added_at"))


def summary_rows(components: DataFrame, bikes: DataFrame, usage: DataFrame, first: DataFrame) -> DataFrame:
    """Component summary rows with the exact integer measures kept beside the
    readable ones (``km_c``: hundredths of km, ``h_c``: hundredths of hours)."""
    b = bikes.select("run_id", F.col("id").alias("bike_id"), F.col("name").alias("bike"))
    u = usage.where(F.col("usage_type") == "current").select(
        "run_id", F.col("component_id").alias("id"), "rides", "distance", "moving_time", "elevation_gain"
    )
    f = first.select(F.col("component_id").alias("id"), "added_at")
    j = components.join(b, ["run_id", "bike_id"], "left").join(u, ["run_id", "id"], "left").join(f, "id", "left")
    return j.select(
        "run_id",
        "id",
        "user_id",
        "bike_id",
        "name",
        "type",
        "status",
        "bike",
        "added_at",
        "retired_at",
        "rides",
        km_hundredths("distance").alias("km_c"),
        hours_hundredths("moving_time").alias("h_c"),
        "elevation_gain",
    )


def component_summary(rows: DataFrame) -> DataFrame:
    """The readable summary: bike name, first installation, current usage in
    km and hours rounded half-up to two decimals."""
    return rows.select(
        "run_id",
        "id",
        "name",
        "type",
        "status",
        "bike",
        "added_at",
        "retired_at",
        "rides",
        scaled("km_c").alias("distance_km"),
        scaled("h_c").alias("moving_time_hours"),
        "elevation_gain",
    )


def present(summary: DataFrame) -> DataFrame:
    """The summary in presentation order: latest first installation first."""
    return summary.orderBy(F.col("added_at").desc_nulls_last(), "run_id", "id")


def _when_status(status: str, c: str) -> Column:
    return F.when(F.col("status") == status, F.col(c))


def lifetime_measures() -> list[Column]:
    """The eighteen measures of the lifetime report, as aggregate columns over
    summary rows."""
    ri = instant("retired_at")
    n = F.count(ri)
    lo, hi = F.min(ri), F.max(ri)
    span = F.unix_micros(hi) - F.unix_micros(lo)
    years = scaled(half_up_div(span.cast("decimal(38,0)") * 100, F.lit(MICROS_PER_YEAR).cast("decimal(38,0)") * (n - 1)))
    return [
        F.count(F.lit(1)).alias("total_components"),
        F.count_if(F.col("status") == "installed").alias("currently_installed"),
        F.count_if(F.col("status") == "retired").alias("retired_count"),
        F.count_if(F.col("status") == "not_installed").alias("inventory_count"),
        avg_half_up(_when_status("retired", "km_c")).alias("avg_km_at_retirement"),
        scaled(F.min(_when_status("retired", "km_c"))).alias("min_km_at_retirement"),
        scaled(F.max(_when_status("retired", "km_c"))).alias("max_km_at_retirement"),
        avg_half_up(_when_status("retired", "h_c")).alias("avg_hours_at_retirement"),
        avg_half_up(_when_status("retired", "rides"), 0).alias("avg_rides_at_retirement"),
        avg_half_up(_when_status("installed", "km_c")).alias("avg_km_currently_installed"),
        avg_half_up(_when_status("installed", "h_c")).alias("avg_hours_currently_installed"),
        avg_half_up(_when_status("installed", "rides"), 0).alias("avg_rides_currently_installed"),
        F.to_date(lo).alias("earliest_retirement"),
        F.to_date(hi).alias("latest_retirement"),
        n.alias("components_with_retirement_dates"),
        F.when((n > 1) & (F.to_date(lo) != F.to_date(hi)), years).alias("avg_years_between_replacements"),
    ]


def lifetime_analysis(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lifetime report grouped by ``keys`` (default: run, bike name, type).

    Grouping by bike name merges namesake bikes, as the single-account report
    always did; ``fleet_lifetime`` groups by account and bike id instead.
    """
    keys = keys or ["run_id", "bike", "type"]
    return rows.groupBy(*keys).agg(*lifetime_measures())


def present_lifetime(report: DataFrame) -> DataFrame:
    """Presentation order: bike ascending with NULLs first, then the largest
    and most-retired groups first."""
    return report.orderBy(F.col("bike").asc_nulls_first(), F.col("total_components").desc(), F.col("retired_count").desc())


def net_usage(usage: DataFrame) -> DataFrame:
    """Current minus initial usage per (run, component) with a current row; a
    missing initial row or field counts as zero."""
    cur = usage.where(F.col("usage_type") == "current")
    ini = usage.where(F.col("usage_type") == "initial").select(
        "run_id", "component_id", *[F.col(c).alias(f"i_{c}") for c in ("rides", "distance", "moving_time", "elevation_gain")]
    )
    j = cur.join(ini, ["run_id", "component_id"], "left")
    zero = {"rides": F.lit(0).cast("long"), "distance": F.lit(0.0), "moving_time": F.lit(0).cast("long"), "elevation_gain": F.lit(0.0)}
    return j.select(
        "run_id",
        "component_id",
        *[(F.col(c) - F.coalesce(F.col(f"i_{c}"), zero[c])).alias(c) for c in ("rides", "distance", "moving_time", "elevation_gain")],
    )


def facet_counts(table: DataFrame, columns: list[str] | None = None, where=None) -> DataFrame:
    """Rows per value of each facet column, after an optional filter, as a
    browsing interface shows them; NULL is a value of its own.

    Values are cast to text so several columns share one result; the default
    facets are a components table's status and type.
    """
    columns = columns or ["status", "type"]
    rows = table.where(where) if where is not None else table
    facets = rows.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    )
    return facets.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def account_summary(chosen: DataFrame, bikes: DataFrame, components: DataFrame, bike_usage: DataFrame) -> DataFrame:
    """Fleet size per account in its chosen run: bikes, components by status and
    total bike distance in km."""
    runs = chosen.select("user_id", "run_id")
    b = bikes.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("bikes"))
    c = components.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        F.count_if(F.col("status") == "installed").alias("installed"),
        F.count_if(F.col("status") == "retired").alias("retired"),
        F.count_if(F.col("status") == "not_installed").alias("not_installed"),
    )
    d = bike_usage.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(F.sum("distance").alias("m"))
    j = runs.join(b, "run_id", "left").join(c, "run_id", "left").join(d, "run_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "user_id",
        "run_id",
        F.coalesce("bikes", zero).alias("bikes"),
        F.coalesce("installed", zero).alias("installed"),
        F.coalesce("retired", zero).alias("retired"),
        F.coalesce("not_installed", zero).alias("not_installed"),
        (F.coalesce(F.col("m"), F.lit(0.0)) / 1000.0).alias("total_km"),
    )


def monthly_retirements(components: DataFrame) -> DataFrame:
    """Retired components per UTC calendar month and type."""
    t = components.where(F.col("status") == "retired").select("type", instant("retired_at").alias("t")).where(F.col("t").isNotNull())
    return t.groupBy(F.trunc(F.to_date("t"), "month").alias("month"), "type").agg(F.count(F.lit(1)).alias("retirements"))


def retired_distances(rows: DataFrame) -> DataFrame:
    """(type, km_c) of retired summary rows with a distance."""
    return rows.where((F.col("status") == "retired") & F.col("km_c").isNotNull()).select("type", "km_c")


def retirement_km_percentiles(retired: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p90 and the maximum of distance at
    retirement per type.

    Values are first counted per (type, distance), so the ranking window runs
    over distinct distances (bounded by the distance grid), not over rows; a
    type holding most of the fleet does not put its rows in one task.
    """
    counted = retired.groupBy("type", "km_c").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("type").orderBy("km_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("cum", F.sum("k").over(w)).withColumn("n", F.sum("k").over(Window.partitionBy("type")))
    return ranked.groupBy("type").agg(
        F.first("n").alias("n"),
        scaled(F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("km_c")))).alias("p50"),
        scaled(F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col("km_c")))).alias("p90"),
        scaled(F.max("km_c")).alias("max_km"),
    )


def part_survival(rows: DataFrame) -> DataFrame:
    """Estimated share of parts that last longer than each distance, per type.

    Parts still in use count as lasting at least as far as they have been ridden
    (the product-limit estimate), so that young fleets don't read too low.  Rows are
    first counted per distance; the running totals and the running product go over
    distinct distances.
    """
    counted = rows.where(F.col("km_c").isNotNull()).groupBy("type", "km_c").agg(
        F.count(F.lit(1)).alias("parts"), F.count_if(F.col("status") == "retired").alias("retired")
    )
    farther = Window.partitionBy("type").orderBy(F.desc("km_c"))
    retired = counted.withColumn("at_risk", F.sum("parts").over(farther)).where("retired > 0")
    nearer = Window.partitionBy("type").orderBy("km_c")
    lasting = F.product((F.col("at_risk") - F.col("retired")) / F.col("at_risk")).over(nearer)
    return retired.select("type", scaled("km_c").alias("km"), "at_risk", "retired", lasting.alias("survival"))


def approx_retirement_quantiles(retired: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of distance at retirement per type.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; its rank error is at most n / accuracy.
    """
    return retired.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("km_c", [0.5, 0.9], accuracy).alias("q"),
    ).select("type", "n", scaled(F.col("q")[0]).alias("p50"), scaled(F.col("q")[1]).alias("p90"))


def approx_distinct_components(component_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per type and an estimate of its distinct component ids
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return component_records.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).cast("double").alias("approx_components")
    )


def top_accounts(landed_components: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most list rows; ties by smaller user_id.

    Counts are aggregated per account first, so only one row per account
    reaches the final ranking.
    """
    per = landed_components.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("run_id").alias("runs"))
    w = Window.orderBy(F.col("rows").desc(), F.col("user_id"))
    top = per.orderBy(F.col("rows").desc(), F.col("user_id")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "rows", "runs")


def service_life(rows: DataFrame) -> DataFrame:
    """Days from first installation to retirement of each retired component."""
    r = rows.where(F.col("status") == "retired").select(
        F.col("id").alias("component_id"), "user_id", "type", "added_at", instant("retired_at").alias("retired"), "km_c"
    )
    r = r.where(F.col("added_at").isNotNull() & F.col("retired").isNotNull())
    return r.select(
        "component_id", "user_id", "type", "added_at", "retired", days_between("retired", "added_at").alias("days"), scaled("km_c").alias("distance_km")
    )


def wear_rate_fit(life: DataFrame) -> DataFrame:
    """Least-squares line of distance at retirement on days of service per type.

    Uses the closed-form sums (n, sums of x, y, x^2, y^2 and xy), centred on
    per-type means in a second pass for numerical stability; both passes are
    plain aggregations.
    """
    t = life.where((F.col("days") > 0) & F.col("distance_km").isNotNull()).select("type", F.col("days").alias("x"), F.col("distance_km").alias("y"))
    means = t.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    c = t.join(means, "type").select("type", "n", "mx", "my", "y", (F.col("x") - F.col("mx")).alias("dx"), (F.col("y") - F.col("my")).alias("dy"))
    s = c.groupBy("type", "n", "mx", "my").agg(
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
        (F.max("dx") - F.min("dx")).alias("xrange"),
        (F.max("y") - F.min("y")).alias("yrange"),
    )
    s = s.where((F.col("n") >= 2) & (F.col("xrange") > 0) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    return s.select(
        "type",
        "n",
        slope.alias("slope_km_per_day"),
        (F.col("my") - slope * F.col("mx")).alias("intercept_km"),
        F.when(F.col("yrange") > 0, 1 - (F.col("syy") - slope * F.col("sxy")) / F.col("syy")).alias("r2"),
    )


def retirement_forecast(rows: DataFrame, life: DataFrame) -> DataFrame:
    """Predicted distance at retirement for every installed component.

    The prediction is the mean distance at retirement of those retired
    components of the type that went further than this one has, so it is never
    below the distance ridden.  A component that outlasted all of them is due
    now.  Distances are compared by whole km, which keeps the running sums per
    type to one row per km.  ``retired_n`` counts the components compared with.
    """
    inst = rows.where(F.col("status") == "installed").select(
        "run_id", F.col("id").alias("component_id"), "user_id", "type", scaled("km_c").alias("distance_km"),
        F.floor(F.coalesce("km_c", F.lit(0)) / 100).alias("km"),
    )
    retired = life.where(F.col("distance_km").isNotNull()).select("type", F.floor("distance_km").alias("km"), "distance_km")
    grid = (
        retired.groupBy("type", "km").agg(F.count(F.lit(1)).alias("n"), F.sum("distance_km").alias("total"))
        .unionByName(inst.select("type", "km", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total")).distinct())
        .groupBy("type", "km").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    further = Window.partitionBy("type").orderBy(F.col("km").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ahead = grid.select(
        "type", "km", F.coalesce(F.sum("n").over(further), F.lit(0)).alias("retired_n"), F.sum("total").over(further).alias("total")
    )
    ridden = F.coalesce("distance_km", F.lit(0.0))
    predicted = F.when(F.col("retired_n") > 0, F.greatest(F.col("total") / F.col("retired_n"), ridden)).otherwise(ridden)
    return inst.join(ahead, ["type", "km"], "left").select(
        "run_id",
        "component_id",
        "user_id",
        "type",
        "distance_km",
        "retired_n",
        predicted.alias("predicted_km_at_retirement"),
        (predicted - ridden).alias("remaining_km"),
    )


def with_net_usage(rows: DataFrame, usage: DataFrame) -> DataFrame:
    """Summary rows whose usage is current minus initial usage, on exact
    decimal values; NULL for a component without current usage."""
    fields = {"rides": "long", "distance": "decimal(38,9)", "moving_time": "long"}
    cur, ini = (
        usage.where(F.col("usage_type") == kind).select("run_id", F.col("component_id").alias("id"), *(F.col(c).cast(t).alias(f"{kind}_{c}") for c, t in fields.items()))
        for kind in ("current", "initial")
    )
    net = {c: F.col(f"current_{c}") - F.coalesce(F.col(f"initial_{c}"), F.lit(0).cast(t)) for c, t in fields.items()}
    nets = cur.join(ini, ["run_id", "id"], "left").select(
        "run_id", "id", net["rides"].alias("rides"), km_hundredths(net["distance"]).alias("km_c"), hours_hundredths(net["moving_time"]).alias("h_c")
    )
    return rows.drop("rides", "km_c", "h_c").join(nets, ["run_id", "id"], "left")


def wear_by_ride_tag(rows: DataFrame, elements: DataFrame) -> DataFrame:
    """Distance at retirement per type and ride tag of the installations that a
    component served on; a component counts under each of its tags, or under
    NULL without any."""
    tags = elements.select(F.col("component_id").alias("id"), F.explode("ride_tags").alias("tag")).where(F.col("tag").isNotNull()).distinct()
    retired = rows.where((F.col("status") == "retired") & F.col("km_c").isNotNull()).select("id", "type", "km_c")
    return retired.join(tags, "id", "left").groupBy("type", "tag").agg(
        F.count(F.lit(1)).alias("components"),
        avg_half_up("km_c").alias("avg_km"),
        scaled(F.min("km_c")).alias("min_km"),
        scaled(F.max("km_c")).alias("max_km"),
    )
