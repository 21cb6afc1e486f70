"""One job per report query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is a folder holding the input tables as Parquet (``yard_tabs``,
``tab_rows``, ``rider_days``, ``report_runs``). Every job reads whole tables
and returns a lazy DataFrame, except where the job's purpose is a write
(cleaning, merges, refreshes, backfills and reports): those write into a new
folder under the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import anomalies, cleaning, diagnosis, kpis, presentation, quality, retention, riders, runs, slices, store, trends
from fleetpulse.operators.model import ReportModel
from fleetpulse.plans.backfill import run_backfill
from fleetpulse.plans.clean import clean_facts, run_clean, run_tab_checks
from fleetpulse.plans.report import run_daily_report
from fleetpulse.sources import tabs
from fleetpulse.sources.tables import FACT_COLUMNS, REPORT_RUNS, TAB_ROWS, YARD_TABS, read_facts, read_table
from fleetpulse.storage import read_version, scratch_path, staged, write_version
from fleetpulse.streaming.compaction import compaction_report

# Defaults of the parameterised slices.
DEFAULT_DAY = "2025-03-07"
DEFAULT_SCOPE = "bangalore"
COMPACT_UNTIL = dt.datetime(2025, 4, 1)


def _export(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, YARD_TABS), read_table(spark, base_dir, TAB_ROWS)


def _model(spark: SparkSession, base_dir: str) -> ReportModel:
    """The report model of the stored facts, for tables that read the day totals in several branches.

    Its day totals are written once to the checkpoint folder and shared.
    """
    return ReportModel(read_facts(spark, base_dir))


def _chain(spark: SparkSession, base_dir: str) -> ReportModel:
    """The report model for a table built in one chain over the day totals (no shared write)."""
    return ReportModel(read_facts(spark, base_dir), materialize=False)


# -- ingest and cleaning --------------------------------------------------------
def route_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return tabs.route_sources(read_table(spark, base_dir, YARD_TABS))


def repair_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tabs.repair_headers(read_table(spark, base_dir, YARD_TABS))


def scan_tabs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.scan_tabs(*_export(spark, base_dir))


def union_tabs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.union_tabs(*_export(spark, base_dir))


def header_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.header_layouts(*_export(spark, base_dir))


def validate_tab_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every tab, write the validation table and read it back."""
    return read_version(spark, run_tab_checks(spark, base_dir, scratch_path(spark, "tab_checks")))


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.parse_dates(*_export(spark, base_dir))


def coerce_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.coerce_measures(*_export(spark, base_dir))


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.project_columns(*_export(spark, base_dir))


def dedup_rider_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedup_rider_day(*_export(spark, base_dir))


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job and return the quarantine written beside the facts."""
    return read_version(spark, run_clean(spark, base_dir, scratch_path(spark, "clean")).quarantine)


def clean_rider_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job (facts, quarantine, audit and tab checks) and return the written facts."""
    paths = run_clean(spark, base_dir, scratch_path(spark, "clean"))
    return read_version(spark, paths.facts).select(*FACT_COLUMNS)


def duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.duplicate_conflicts(*_export(spark, base_dir))


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.load_audit(*_export(spark, base_dir))


def arrival_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.arrival_delay_profile(*_export(spark, base_dir))


def unreadable_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.unreadable_measures(*_export(spark, base_dir))


# -- KPIs ---------------------------------------------------------------------
def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_kpis(read_facts(spark, base_dir))


def kpi_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.kpi_changes(read_facts(spark, base_dir))


def city_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).city_metrics


def city_rider_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).city_rider_counts


def city_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).city_changes


def daily_scope_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).daily_scope_kpis


def scope_kpi_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).scope_kpi_changes


def scope_week_over_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).scope_week_over_week


def approx_active_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_active_riders(read_facts(spark, base_dir))


def approx_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_daily_kpis(read_facts(spark, base_dir))


def rider_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.rider_retention(read_facts(spark, base_dir))


def city_week_over_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.city_week_over_week(read_facts(spark, base_dir))


# -- riders -------------------------------------------------------------------
def earnings_change_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return riders.earnings_change_sources(read_facts(spark, base_dir))


def missed_order_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    return riders.missed_order_riders(read_facts(spark, base_dir))


def rider_stop_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return riders.rider_stop_risk(read_facts(spark, base_dir))


def window_active_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a record of the active riders per day and city, and answer every window from these records."""
    path = scratch_path(spark, "rider_records")
    riders.add_rider_records(read_facts(spark, base_dir), path)
    return riders.window_active_riders(spark.read.parquet(path))


def shared_rider_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return riders.shared_rider_accounts(read_facts(spark, base_dir))


# -- anomalies and outcomes -----------------------------------------------------
def earnings_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.earnings_anomalies(read_facts(spark, base_dir))


def advice_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.advice_outcomes(_model(spark, base_dir), read_facts(spark, base_dir))


# -- slices -------------------------------------------------------------------
def trailing_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return slices.trailing_window(read_facts(spark, base_dir))


def day_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return slices.day_slice(read_facts(spark, base_dir), DEFAULT_DAY)


def scope_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return slices.scope_slice(read_facts(spark, base_dir), DEFAULT_SCOPE)


# -- trends and city report -------------------------------------------------------
def earnings_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.earnings_trend(read_facts(spark, base_dir))


def trend_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.trend_with_total(read_facts(spark, base_dir))


def trend_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).trend_context


def trend_extrema(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.trend_extrema(read_facts(spark, base_dir))


def trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.trend_series(read_facts(spark, base_dir))


def city_supply_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.city_supply_earnings(read_facts(spark, base_dir))


def city_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).city_report


# -- diagnosis and presentation -----------------------------------------------------
def weighted_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.weighted_rollup(_model(spark, base_dir))


def classify_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.classify_issue(_model(spark, base_dir))


def recovery_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.recovery_estimate(_model(spark, base_dir))


def action_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.action_plan(_model(spark, base_dir))


def change_narrative(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.change_narrative(_model(spark, base_dir))


def city_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.city_insights(_model(spark, base_dir))


def supply_rule_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.supply_rule_diagnosis(_model(spark, base_dir))


def rule_fire_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.rule_fire_summary(_model(spark, base_dir))


def backfill_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every report table for the whole history; returns the diagnosis inputs and rule of every scope."""
    facts = read_facts(spark, base_dir)
    out = scratch_path(spark, "backfill")
    run_backfill(facts, out)
    written = read_version(spark, f"{out}/rule_inputs")
    return diagnosis.backfill_reports(ReportModel(facts)) if written is None else written


def rollup_sign_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis.rollup_sign_conflicts(_model(spark, base_dir))


def insight_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.insight_digest(_model(spark, base_dir))


def kpi_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.kpi_scorecard(_model(spark, base_dir))


def report_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.report_json(_model(spark, base_dir))


def report_page_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.report_page_cards(_model(spark, base_dir))


# -- data quality -------------------------------------------------------------
def capped_completion_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.capped_completion_days(read_facts(spark, base_dir))


def city_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.city_day_gaps(read_facts(spark, base_dir))


def cross_city_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cross_city_riders(read_facts(spark, base_dir))


def mobile_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.mobile_variants(read_facts(spark, base_dir))


# -- store, refresh and persistence ----------------------------------------------------
def _written_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of the export, written once because merges read them several times, all days together."""
    return staged(clean_facts(spark, base_dir), "fresh_facts")


def merge_rider_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the cleaned export into the stored facts, writing only the days it touches; returns the new store."""
    return store.merge_into_store(read_facts(spark, base_dir), _written_facts(spark, base_dir), scratch_path(spark, "merged_facts"))


def compact_rider_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the export as it arrived, fold its settled days, add the late rows, and count what happened to each day."""
    return compaction_report(*_export(spark, base_dir), scratch_path(spark, "arrivals"), COMPACT_UNTIL)


def affected_report_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.affected_report_dates(read_facts(spark, base_dir), clean_facts(spark, base_dir))


def refresh_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the cleaned export into the stored facts, then recompute and write the report dates it affects."""
    stored, fresh = read_facts(spark, base_dir), _written_facts(spark, base_dir)
    dates = scratch_path(spark, "affected_dates")
    write_version(store.affected_report_dates(stored, fresh), dates)
    affected = read_version(spark, dates).select("report_date")
    merged = store.merge_into_store(stored, fresh, scratch_path(spark, "merged_facts"))
    reports = scratch_path(spark, "city_report")
    write_version(store.refresh_reports(merged, affected), reports, "report_date", affected)
    return read_version(spark, reports)


def write_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the city report for every report date to a new location and read it back."""
    model = _model(spark, base_dir)
    path = scratch_path(spark, "write_report")
    write_version(model.city_report, path, "report_date", model.spine)
    return read_version(spark, path)


def daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the end-to-end report job into a new location; returns its fleet KPI table."""
    return run_daily_report(spark, base_dir, scratch_path(spark, "daily_report"))


# -- report runs --------------------------------------------------------------
def resolve_report_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.resolve_report_dates(read_table(spark, base_dir, REPORT_RUNS))


def report_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.report_run_history(read_table(spark, base_dir, REPORT_RUNS))


def stale_report_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = cleaning.parsed_rows(*_export(spark, base_dir), columns=["synced_at"])
    return runs.stale_report_runs(read_table(spark, base_dir, REPORT_RUNS), parsed)


def replay_report_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    # The replay keeps one row per rider and time, so copies need not go first.
    parsed = cleaning.parsed_rows(*_export(spark, base_dir), distinct=False)
    return runs.replay_report_runs(read_table(spark, base_dir, REPORT_RUNS), parsed)


def report_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = cleaning.parsed_rows(*_export(spark, base_dir), distinct=False)
    return runs.report_corrections(read_table(spark, base_dir, REPORT_RUNS), parsed)


def final_earnings_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = cleaning.parsed_rows(*_export(spark, base_dir), distinct=False)
    daily = kpis.daily_kpis(clean_facts(spark, base_dir))
    return runs.final_earnings_estimate(read_table(spark, base_dir, REPORT_RUNS), parsed, daily)
