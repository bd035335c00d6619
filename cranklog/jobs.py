"""Jobs over a root folder of landed tables.

Each ``*_job(spark, root)`` function reads the landed Parquet tables under
``root`` and returns the job's result as a DataFrame.  ``Fleet`` builds the
shared intermediate tables once per root (landed rows of complete runs, the
installations, the resolved hierarchy, the components table and the
summary), so a job that needs several of them plans them only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cranklog.functions.text import fold_type
from cranklog.operators import audit, builds, details, hierarchy, history, intervals, normalize, periods, refresh, reports, runs, spelling, upkeep, versions
from cranklog.plans import convert, export, history_state, ingest, monthly_sketches, refresh_state, version_history
from cranklog.session import checkpoint_dir, fresh_path
from cranklog.sources import open_tables, read_detail_folder
from cranklog.sources.folders import folder_items, folder_records, open_values, read_folder
from cranklog.sources.tables import FleetTables
from cranklog.streaming import fleet_streams


class Fleet:
    """Shared intermediate tables of one root folder.

    ``placed=False`` leaves out which bike and parent listed components belong
    to, for jobs that do not report it: finding that out searches the whole
    installation hierarchy.
    """

    #: Whether a usage object whose values are all null still gives a row.
    any_key = False

    def __init__(self, spark: SparkSession, root: str, placed: bool = True):
        self.spark = spark
        self.placed = placed
        self.tables = open_tables(spark, root)

    # Runs and landed rows -------------------------------------------------
    @cached_property
    def complete(self) -> DataFrame:
        return runs.complete_runs(self.tables.fetch_runs)

    @cached_property
    def landed_bikes(self) -> DataFrame:
        return runs.landed_bikes(self.tables.bike_records, self.tables.fetch_runs)

    @cached_property
    def landed_components(self) -> DataFrame:
        return runs.landed_components(self.tables.component_records, self.tables.fetch_runs)

    # Stored details --------------------------------------------------------
    @cached_property
    def documents(self) -> DataFrame:
        return details.parse_documents(self.tables.detail_files)

    @cached_property
    def elements(self) -> DataFrame:
        """Installation elements, parsed once and checkpointed: every
        hierarchy, audit and report job reads them several times."""
        checkpoint_dir(self.spark)
        return details.installation_elements(self.documents).checkpoint(eager=True)

    @cached_property
    def installations(self) -> DataFrame:
        return details.installations(self.elements)

    @cached_property
    def stored(self) -> DataFrame:
        return details.stored_files(self.tables.detail_files)

    # Hierarchy -------------------------------------------------------------
    @cached_property
    def ancestry(self) -> DataFrame:
        return hierarchy.ancestry(self.installations)

    @cached_property
    def resolved(self) -> DataFrame:
        return hierarchy.resolve_bike(self.installations, self.ancestry)

    @cached_property
    def parents(self) -> DataFrame:
        return hierarchy.first_parent(self.installations)

    # Base tables -----------------------------------------------------------
    @cached_property
    def bikes(self) -> DataFrame:
        return normalize.bikes(self.landed_bikes)

    @cached_property
    def bike_usage(self) -> DataFrame:
        return normalize.bike_usage(self.landed_bikes, self.any_key)

    @cached_property
    def bike_strava(self) -> DataFrame:
        return normalize.bike_strava(self.landed_bikes, self.any_key)

    @cached_property
    def usage(self) -> DataFrame:
        return normalize.component_usage(self.landed_bikes, self.landed_components, self.any_key)

    @cached_property
    def components(self) -> DataFrame:
        hierarchy_ = (self.resolved, self.parents) if self.placed else ()
        return normalize.components(self.landed_bikes, self.landed_components, *hierarchy_)

    @cached_property
    def first_installed(self) -> DataFrame:
        return reports.first_installed(self.installations)

    # Key audit and run choice ---------------------------------------------
    @cached_property
    def key_audit(self) -> DataFrame:
        return audit.key_audit(self.landed_bikes, self.landed_components, self.installations)

    @cached_property
    def passing(self) -> DataFrame:
        """Complete runs without repeated bike or component ids."""
        bad = audit.failing_runs(self.key_audit)
        return self.complete.join(bad, "run_id", "left_anti")

    @cached_property
    def latest_runs(self) -> DataFrame:
        fr = self.tables.fetch_runs
        counts = fr.groupBy("user_id").agg(F.count(F.lit(1)).alias("runs"), F.count_if(runs.is_complete()).alias("complete_runs"))
        best = self.passing.groupBy("user_id").agg(F.max_by(F.struct("run_id", "started_at"), F.struct("started_at", "run_id")).alias("b"))
        return counts.join(best, "user_id", "left").select("user_id", "runs", "complete_runs", "b.run_id", "b.started_at")

    @cached_property
    def chosen(self) -> DataFrame:
        """The run each account's fleet reports use: (user_id, run_id, started_at)."""
        return self.latest_runs.where(F.col("run_id").isNotNull()).select("user_id", "run_id", "started_at")

    # Summary ---------------------------------------------------------------
    @cached_property
    def summary_rows(self) -> DataFrame:
        comps = self.components.join(self.passing.select("run_id"), "run_id", "left_semi")
        return reports.summary_rows(comps, self.bikes, self.usage, self.first_installed)

    @cached_property
    def chosen_summary(self) -> DataFrame:
        """Summary rows of the chosen runs, with the run's account as user_id."""
        rows = self.summary_rows.drop("user_id")
        return rows.join(self.chosen.select("run_id", "user_id"), "run_id")

    @cached_property
    def lifetime(self) -> DataFrame:
        """The lifetime report over the chosen runs of all accounts."""
        return reports.lifetime_analysis(self.chosen_summary, ["user_id", "bike_id", "type"])

    def of_runs(self, fetch_runs: DataFrame) -> Fleet:
        """The same tables with only these runs.  What follows from the stored
        details alone is shared, not computed again."""
        part = Fleet(self.spark, self.tables.root)
        part.tables = FleetTables(self.spark, self.tables.root, {"fetch_runs": fetch_runs})
        part.installations, part.resolved, part.parents = self.installations, self.resolved, self.parents
        return part

    @cached_property
    def chosen_components(self) -> DataFrame:
        return self.components.join(self.chosen.select("run_id"), "run_id", "left_semi")

    @cached_property
    def spans(self) -> DataFrame:
        return intervals.installation_spans(self.installations)

    @cached_property
    def service_life(self) -> DataFrame:
        return reports.service_life(self.chosen_summary)

    @cached_property
    def statuses(self) -> DataFrame:
        return history.run_statuses(self.landed_bikes, self.landed_components)

    @cached_property
    def run_pairs(self) -> DataFrame:
        return history.run_pairs(self.complete)

    # Refresh ---------------------------------------------------------------
    @cached_property
    def plan(self) -> DataFrame:
        planned = refresh.planned_ids(self.tables.fetch_runs, runs.landed_components(self.tables.component_records))
        return refresh.refresh_plan(planned, self.stored)

    @cached_property
    def pairs(self) -> DataFrame:
        return refresh.paired_payloads(self.tables.component_payloads, self.tables.installation_payloads)


class Folders(Fleet):
    """The tables of download folders, each taken as one complete run."""

    any_key = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.folders = spark.read.parquet(f"{root.rstrip('/')}/download_folders.parquet")

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folders:
        """One folder of JSON files, given by its path."""
        folder = cls.__new__(cls)
        Fleet.__init__(folder, spark, path)
        folder.folders = read_folder(spark, path)
        folder.tables = FleetTables(spark, path, {"detail_files": read_detail_folder(spark, f"{path.rstrip('/')}/component_details")})
        return folder

    @cached_property
    def items(self) -> DataFrame:
        return folder_items(self.folders)

    @cached_property
    def records(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return folder_records(self.items)

    @cached_property
    def accepted(self) -> DataFrame:
        """Folders that are converted: (run_id)."""
        return self.complete.join(audit.failing_runs(self.key_audit), "run_id", "left_anti")

    @cached_property
    def complete(self) -> DataFrame:
        ids = self.folders.select(F.col("folder_id").alias("run_id")).distinct()
        return ids.join(self.records[2], "run_id", "left_anti")

    @cached_property
    def landed_bikes(self) -> DataFrame:
        return self.records[0].join(self.complete, "run_id", "left_semi")

    @cached_property
    def landed_components(self) -> DataFrame:
        return self.records[1].join(self.complete, "run_id", "left_semi")

    @cached_property
    def rejected(self) -> DataFrame:
        """Folders that are not converted: (folder_id, reason)."""
        repeats = audit.failing_runs(self.key_audit).select("run_id", F.lit("an id repeats").alias("reason"))
        return self.records[2].union(repeats).withColumnRenamed("run_id", "folder_id")


# Base tables ------------------------------------------------------------------


def bikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each complete run's bikes list as the bikes table."""
    return Fleet(spark, root).bikes


def bike_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """One usage row per bike with a non-empty usage object."""
    return Fleet(spark, root).bike_usage


def bike_strava_job(spark: SparkSession, root: str) -> DataFrame:
    """One linked-account row per bike with a non-empty linked-account object."""
    return Fleet(spark, root).bike_strava


def embedded_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Components embedded in each complete run's bikes."""
    return normalize.embedded_components(Fleet(spark, root).landed_bikes)


def listed_components_job(spark: SparkSession, root: str) -> DataFrame:
    """The three standalone component lists of each complete run."""
    return normalize.listed_components(Fleet(spark, root).landed_components)


def installed_components_job(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence per installed component id and run."""
    f = Fleet(spark, root)
    return normalize.installed_components(f.landed_bikes, f.landed_components)


def component_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Current and initial usage rows per run and component."""
    return Fleet(spark, root).usage


def components_job(spark: SparkSession, root: str) -> DataFrame:
    """The components table of every complete run, with bike and parent."""
    return Fleet(spark, root).components


def parse_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Installation elements of every valid stored detail document."""
    f = Fleet(spark, root)
    return f.elements.select("file_name", "ordinal", "detail_component_id", *[c for c in details.INSTALLATION_TEXT_FIELDS], *details.TAG_FIELDS)


def detail_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail files whose bodies are not valid detail documents."""
    return details.quarantine(Fleet(spark, root).documents)


def installations_job(spark: SparkSession, root: str) -> DataFrame:
    """The installations table of all stored detail documents."""
    return Fleet(spark, root).installations


# Hierarchy --------------------------------------------------------------------


def first_installed_job(spark: SparkSession, root: str) -> DataFrame:
    """Earliest readable installation time per component."""
    return Fleet(spark, root).first_installed


def first_parent_job(spark: SparkSession, root: str) -> DataFrame:
    """Target of each component's first component-on-component installation."""
    return Fleet(spark, root).parents


def resolve_bike_job(spark: SparkSession, root: str) -> DataFrame:
    """The bike each component ultimately belongs to."""
    return Fleet(spark, root).resolved


def ancestry_path_job(spark: SparkSession, root: str) -> DataFrame:
    """The chain of components from each resolved component to its bike."""
    return Fleet(spark, root).ancestry


def installation_cycles_job(spark: SparkSession, root: str) -> DataFrame:
    """Components on directed cycles of component-on-component installations."""
    return hierarchy.installation_cycles(Fleet(spark, root).installations)


def assembly_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Components linked into assemblies by component-on-component installations."""
    return hierarchy.assembly_groups(Fleet(spark, root).installations)


def bike_assembly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per bike, components resolving to it directly and through others."""
    return hierarchy.bike_assembly_counts(Fleet(spark, root).ancestry)


# Reports ----------------------------------------------------------------------


def component_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One readable row per component of every run passing the key audit."""
    return reports.component_summary(Fleet(spark, root).summary_rows)


def lifetime_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime report per run, bike name and component type."""
    return reports.lifetime_analysis(Fleet(spark, root).summary_rows)


def latest_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the latest complete run that passes the key audit."""
    return Fleet(spark, root).latest_runs


def fleet_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime report of the whole fleet by account, bike id and type."""
    return Fleet(spark, root).lifetime


def parts_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """What parts cost per bike, type and currency, and per kilometre."""
    purchases = spark.read.parquet(f"{root.rstrip('/')}/component_purchases.parquet")
    return upkeep.parts_cost(Fleet(spark, root).chosen_summary, purchases)


def maintenance_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each installed component is from its usual retirement."""
    f = Fleet(spark, root)
    checkpoint_dir(spark)
    f.chosen_summary = f.chosen_summary.checkpoint()
    return upkeep.maintenance_plan(f.chosen_summary, f.lifetime, history.bike_usage_growth(f.landed_bikes, f.complete))


def net_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Usage accrued in the app: current minus initial usage."""
    f = Fleet(spark, root)
    return reports.net_usage(f.usage.join(f.passing.select("run_id"), "run_id", "left_semi"))


def facet_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per status and per type over the fleet's current components."""
    return reports.facet_counts(Fleet(spark, root, placed=False).chosen_components)


def account_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Fleet size per account in its chosen run."""
    f = Fleet(spark, root, placed=False)
    return reports.account_summary(f.chosen, f.bikes, f.components, f.bike_usage)


def monthly_retirements_job(spark: SparkSession, root: str) -> DataFrame:
    """Retirements per calendar month and type across the fleet."""
    return reports.monthly_retirements(Fleet(spark, root, placed=False).chosen_components)


def retirement_km_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th percentile and maximum distance at retirement per type."""
    return reports.retirement_km_percentiles(reports.retired_distances(Fleet(spark, root, placed=False).chosen_summary))


def part_survival_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of the parts of a type that last beyond each distance."""
    return reports.part_survival(Fleet(spark, root, placed=False).chosen_summary)


def approx_retirement_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of distance at retirement per type."""
    return reports.approx_retirement_quantiles(reports.retired_distances(Fleet(spark, root, placed=False).chosen_summary))


def approx_distinct_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct components per type over all landed list rows."""
    return reports.approx_distinct_components(Fleet(spark, root).tables.component_records)


def top_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the most listed component rows."""
    return reports.top_accounts(runs.landed_components(Fleet(spark, root).tables.component_records))


def service_life_job(spark: SparkSession, root: str) -> DataFrame:
    """Days from first installation to retirement of each retired component."""
    return Fleet(spark, root, placed=False).service_life


def wear_rate_fit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per type, a least-squares line of distance at retirement on days of service."""
    return reports.wear_rate_fit(Fleet(spark, root, placed=False).service_life)


def retirement_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted distance at retirement of each installed component."""
    f = Fleet(spark, root, placed=False)
    return reports.retirement_forecast(f.chosen_summary, f.service_life)


def net_lifetime_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """The lifetime report over usage accrued in the app."""
    f = Fleet(spark, root)
    return reports.lifetime_analysis(reports.with_net_usage(f.summary_rows, f.usage))


def type_folded_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    """The lifetime report with spelling variants of a type in one group."""
    return reports.lifetime_analysis(Fleet(spark, root).summary_rows.withColumn("type", fold_type("type")))


def wear_by_ride_tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Distance at retirement per type, split by the riding a part saw."""
    f = Fleet(spark, root, placed=False)
    return reports.wear_by_ride_tag(f.chosen_summary, f.elements)


def installation_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Duration of every stored installation."""
    return Fleet(spark, root).spans


def overlapping_installations_job(spark: SparkSession, root: str) -> DataFrame:
    """Installations of one component whose time intervals overlap."""
    return intervals.overlapping_installations(Fleet(spark, root).spans)


def bike_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """When each component was on each bike, directly or through others."""
    return periods.bike_periods(Fleet(spark, root).installations)


def installation_distance_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each component was ridden during each period on a bike."""
    f = Fleet(spark, root)
    return periods.installation_distance(periods.bike_periods(f.installations), periods.bike_readings(f.bike_usage, f.complete))


def tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """How often each ride tag is set, per tag column."""
    return intervals.tag_counts(Fleet(spark, root).elements)


def inventory_aging_job(spark: SparkSession, root: str) -> DataFrame:
    """Idle time of each not-installed component since its last removal."""
    f = Fleet(spark, root, placed=False)
    return intervals.inventory_aging(f.chosen_components, f.chosen, f.spans)


def replacement_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive retirements of one type on one bike."""
    return intervals.replacement_intervals(Fleet(spark, root).chosen_components)


# Audits -----------------------------------------------------------------------


def key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids repeated in the keyed tables."""
    return Fleet(spark, root).key_audit


def orphan_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values without a matching row."""
    f = Fleet(spark, root)
    return audit.orphan_audit(f.bikes, f.bike_usage, f.bike_strava, f.components, f.usage, f.installations)


def timestamp_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unset, readable and unreadable values of text timestamp columns."""
    f = Fleet(spark, root)
    return audit.timestamp_audit(f.tables.bike_records, f.tables.component_records, f.elements)


def type_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Component types spelled with other case or spacing."""
    return audit.type_variants(Fleet(spark, root).tables.component_records)


def type_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    """Component types that are probably a more common one misspelt."""
    return spelling.type_suggestions(Fleet(spark, root).tables.component_records)


def same_builds_job(spark: SparkSession, root: str) -> DataFrame:
    """Bikes with the same types of components, mounted in the same way."""
    f = Fleet(spark, root)
    bikes = f.bikes.join(f.chosen.select("run_id"), "run_id", "left_semi")
    return builds.same_builds(bikes, f.chosen_components, f.parents)


def namesake_bikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Bikes of one account sharing a name."""
    f = Fleet(spark, root)
    return audit.namesake_bikes(f.bikes.join(f.chosen.select("run_id"), "run_id", "left_semi"))


def embedded_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Installed components whose embedded and listed copies differ."""
    f = Fleet(spark, root)
    return audit.embedded_drift(f.landed_bikes, f.landed_components)


def default_bike_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs in which an account does not have exactly one default bike."""
    f = Fleet(spark, root)
    return audit.default_bike_audit(f.bikes, f.landed_bikes, f.complete)


def strava_shared_job(spark: SparkSession, root: str) -> DataFrame:
    """Linked activity-service ids attached to more than one bike."""
    f = Fleet(spark, root)
    chosen = f.chosen.select("run_id")
    return audit.strava_shared(f.bike_strava.join(chosen, "run_id", "left_semi"), f.bikes.join(chosen, "run_id", "left_semi"))


def detail_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Components with more than one stored detail file."""
    return audit.detail_conflicts(Fleet(spark, root).stored)


def stale_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail files of components no complete run lists any more."""
    f = Fleet(spark, root)
    return audit.stale_details(f.stored, audit.listed_ids(f.landed_bikes, f.landed_components))


# History ----------------------------------------------------------------------


def status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Component status changes between consecutive runs of an account."""
    f = Fleet(spark, root)
    return history.status_transitions(f.statuses, f.run_pairs)


def retirement_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The run in which each component is first seen retired."""
    f = Fleet(spark, root)
    return history.retirement_events(f.statuses, f.run_pairs, f.landed_components)


def run_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Components added and dropped between consecutive runs of an account."""
    f = Fleet(spark, root)
    return history.run_changes(f.statuses, f.run_pairs)


def usage_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Components whose reported distance went down between runs."""
    f = Fleet(spark, root)
    return history.usage_regression(f.landed_components, f.complete)


def bike_usage_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Rides and distance each bike gained between consecutive runs."""
    f = Fleet(spark, root)
    return history.bike_usage_growth(f.landed_bikes, f.complete)


# Refresh ----------------------------------------------------------------------


def refresh_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Skip or fetch decision per listed component of each account's latest run."""
    return Fleet(spark, root).plan.drop("had_active")


def pair_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Components whose component and installations payloads both arrived."""
    return refresh.pair_details(Fleet(spark, root).pairs)


def refresh_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Downloaded, updated, skipped and failed counts per refreshed run."""
    f = Fleet(spark, root)
    return refresh.refresh_stats(f.plan, f.pairs)


def fetch_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """How payload fetches ended, per run and payload kind."""
    t = Fleet(spark, root).tables
    return refresh.fetch_outcomes(t.component_payloads, t.installation_payloads)


# Publishing jobs ----------------------------------------------------------------


def _base_tables(f: Fleet) -> dict[str, DataFrame]:
    return {
        "bikes": f.bikes,
        "bike_usage": f.bike_usage,
        "bike_strava": f.bike_strava,
        "components": f.components,
        "component_usage": f.usage,
    }


def load_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows each conversion loads and writes, per complete run and table."""
    f = Fleet(spark, root, placed=False)
    return convert.load_counts(f.complete, _base_tables(f), f.installations, f.documents)


def _written_once(rows: DataFrame) -> DataFrame:
    """Rows read back from a new Parquet table, for a job that reads them often."""
    path = fresh_path(rows.sparkSession, "landed")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def convert_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every complete run passing the key audit and return the
    published lifetime report."""
    f = Fleet(spark, root)
    # Every base table and the key audit read these, and each would drop the copies anew.
    f.landed_bikes, f.landed_components = _written_once(f.landed_bikes), _written_once(f.landed_components)
    out = fresh_path(spark, "published")
    published = convert.publish(spark, out, f.complete, _base_tables(f), f.installations, f.documents, f.key_audit)
    return published.lifetime


def _publish_folders(f: Folders, out: str) -> convert.Published:
    f.rejected.write.mode("append").parquet(f"{out}/rejected_folders")
    return convert.publish(f.spark, out, f.complete, _base_tables(f), f.installations, f.documents, f.key_audit)


def convert_folders_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish every sound download folder, list the others with the reason, and
    return the published lifetime report."""
    published = _publish_folders(Folders(spark, root), fresh_path(spark, "folders"))
    return published.lifetime.withColumnRenamed("run_id", "folder_id")


def convert_folder(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Convert one account's folder of downloaded JSON files into tables below
    ``out``; returns the component summary and the lifetime report in their order
    of presentation.  A missing list file is an empty list.  Raises ValueError if
    the folder can't be converted."""
    f = Folders.at(spark, path)
    reasons = sorted({r.reason for r in f.rejected.collect()})
    if reasons:
        raise ValueError(f"{path} can't be converted: {'; '.join(reasons)}")
    published = _publish_folders(f, out)
    return reports.present(published.summary).drop("run_id"), reports.present_lifetime(published.lifetime).drop("run_id")


def open_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Every usage and linked-account key of sound download folders, declared or not."""
    f = Folders(spark, root)
    values = open_values(f.items.join(f.accepted, "run_id", "left_semi"))
    return values.withColumnRenamed("run_id", "folder_id")


def shared_components_job(spark: SparkSession, root: str) -> DataFrame:
    """About how many distinct components any two months share."""
    f = Fleet(spark, root)
    out = fresh_path(spark, "monthly")
    monthly_sketches.add_runs(out, f.complete, f.tables.component_records)
    return monthly_sketches.shared_components(monthly_sketches.monthly(spark, out))


def ingest_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate every run, snapshot complete runs and quarantine the rest."""
    t = Fleet(spark, root).tables
    return ingest.ingest(spark, fresh_path(spark, "ingest"), t.fetch_runs, t.bike_records, t.component_records)


def refresh_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply each account's latest run to the stored details; list the new state."""
    f = Fleet(spark, root)
    return refresh_state.refresh_state(spark, fresh_path(spark, "details"), f.stored, f.plan, f.pairs)


def incremental_history_job(spark: SparkSession, root: str) -> DataFrame:
    """One current-state row per component, brought up to date with all new runs."""
    f = Fleet(spark, root)
    candidates = history.history_rows(runs.landed_components(f.tables.component_records, f.tables.fetch_runs), f.complete)
    root = fresh_path(spark, "history")
    history_state.apply_runs(spark, root, candidates)
    return history_state.read_history(spark, root)


def component_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of every component, one row per period of unchanged state."""
    f = Fleet(spark, root)
    checkpoint_dir(spark)
    out = fresh_path(spark, "versions")
    version_history.apply_runs(spark, out, f.complete, versions.observed_states(f.landed_bikes, f.landed_components))
    return version_history.read_versions(spark, out)


EXPORT_SQL = """
SELECT type, status, count(*) AS components, round(avg(distance_km), 2) AS avg_km
FROM component_summary
GROUP BY type, status
"""


def query_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the published tables as views, run a SQL report over them and
    export it as JSON; returns the exported rows."""
    f = Fleet(spark, root)
    tables = dict(_base_tables(f))
    tables["installations"] = f.installations
    tables["component_summary"] = reports.component_summary(f.summary_rows)
    export.register(tables)
    return export.export(spark, EXPORT_SQL, fresh_path(spark, "export"), "json")


# Streaming jobs -----------------------------------------------------------------


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_list_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Running row counts per run and list while list rows stream in."""
    open_tables(spark, root)
    return fleet_streams.list_counts(spark, _table_path(root, "component_records"), fresh_path(spark, "stream-list-counts"))


def stream_pair_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Payload pairs built as payloads stream in, late halves ignored."""
    f = Fleet(spark, root)
    pairs, _late = fleet_streams.pair_payloads(
        spark,
        f.tables.fetch_runs,
        _table_path(root, "component_payloads"),
        _table_path(root, "installation_payloads"),
        fresh_path(spark, "stream-pairs"),
    )
    return pairs


def stream_missing_halves_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of which only one payload came in time, as of the end of the
    last run's day."""
    f = Fleet(spark, root)
    return fleet_streams.missing_halves(
        spark,
        f.tables.fetch_runs,
        _table_path(root, "component_payloads"),
        _table_path(root, "installation_payloads"),
        fresh_path(spark, "stream-missing"),
        F.lit(f.tables.fetch_runs.agg(F.max("started_at") + F.expr("INTERVAL 2 DAYS")).first()[0]),
    )


def live_lifetime(spark: SparkSession, root: str, fetch_runs_path: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the runs that landed in ``fetch_runs_path`` since the last call to the
    report stored under ``work``, and return it.  The list rows of a run are in the
    tables under ``root`` when the run lands."""
    fleet = Fleet(spark, root)

    def report(fetch_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        chosen = fleet.of_runs(fetch_runs).chosen.checkpoint()
        part = fleet.of_runs(fetch_runs.join(chosen.select("run_id"), "run_id", "left_semi"))
        part.chosen, part.passing = chosen, part.complete
        return chosen, part.lifetime

    return fleet_streams.live_lifetime(spark, fetch_runs_path, work, report, fleet.lifetime.schema, files_per_batch)


def live_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    """The fleet's lifetime report, kept current while runs stream in."""
    return live_lifetime(spark, root, _table_path(root, "fetch_runs"), fresh_path(spark, "live-lifetime"))


def stream_refresh_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail state updated pair by pair as payloads stream in."""
    f = Fleet(spark, root)
    return fleet_streams.refresh_upsert(
        spark,
        f.stored,
        f.plan,
        _table_path(root, "component_payloads"),
        _table_path(root, "installation_payloads"),
        fresh_path(spark, "stream-refresh"),
    )


def stream_retirement_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Newly retired components, one row each, as list rows stream in."""
    f = Fleet(spark, root)
    return fleet_streams.retirement_feed(spark, f.complete, _table_path(root, "component_records"), fresh_path(spark, "stream-retired"))


def stream_fetch_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly payload fetch counts by kind and status."""
    open_tables(spark, root)
    return fleet_streams.fetch_monitor(
        spark, _table_path(root, "component_payloads"), _table_path(root, "installation_payloads"), fresh_path(spark, "stream-monitor")
    )
