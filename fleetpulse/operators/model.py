"""Shared intermediate tables of the report, built once per fact input.

``ReportModel`` wraps a fact DataFrame and exposes the report's tables. They
all descend from one small table, the fleet and city day totals, which is
built from a single per-(day, city, rider) reduction of the facts.

Different report tables read different columns of those totals, so Spark
would prune the shared reduction differently in each branch and could not
reuse it; when the session names a checkpoint folder, the day totals
(days x scopes rows) are therefore written there once as a small table, and
every report table reads it. That also cuts the lineage back to the facts,
so a lost executor never re-reads them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.kpis import (
    CHANGE_COLUMNS,
    FLEET_SCOPE,
    SUMS,
    city_day_totals,
    city_metrics_from_totals,
    day_spine,
    fleet_day_totals,
    rider_counts_from_totals,
    rider_day_totals,
    with_changes,
    with_kpis,
    with_offset_changes,
)
from fleetpulse.operators.trends import (
    WINDOW_DAYS,
    city_report_from_totals,
    context_from_trend,
    series_from_trend,
    trend_from_city_totals,
    with_totals,
)
from fleetpulse.storage import scratch_path

TOTAL_COLUMNS = [*SUMS, "rows", "T", "V"]


class ReportModel:
    """Report tables over one fact DataFrame (columns of ``rider_days``).

    Use ``materialize=False`` for a query that reads a single report table
    built in one chain (daily KPIs, changes, trend lines): its plan reduces
    the facts once anyway, and writing the totals would only add a job.
    """

    def __init__(
        self,
        facts: DataFrame,
        window_days: int = WINDOW_DAYS,
        report_dates: DataFrame | None = None,
        materialize: bool = True,
    ):
        """``report_dates`` (column ``report_date``) fixes the fleet report dates; by default
        every day from the first to the last fact day. A requested date without
        facts gets zero fleet KPIs. With ``materialize`` (and a checkpoint folder
        configured) the day totals are written there when first needed."""
        self.facts = facts
        self.window_days = window_days
        self.report_dates = report_dates
        self.materialize = materialize

    # -- base aggregates ----------------------------------------------------
    @cached_property
    def day_totals(self) -> DataFrame:
        """Fleet rows (``city`` null, ``is_total``) and city rows of G, A, N, R, L, rows, T, V per day.

        Both halves read every column of the per-rider reduction, so within
        this one plan they share its fact-sized shuffle.
        """
        totals = rider_day_totals(self.facts)
        if self.report_dates is None:
            fleet = fleet_day_totals(self.facts, totals)
        else:
            days = self.report_dates.select(
                F.explode(F.array(F.col("report_date"), F.date_sub("report_date", 1))).alias("day")
            ).distinct()
            fleet = fleet_day_totals(self.facts, totals, days)
        fleet = fleet.select(
            "day", F.lit(None).cast("string").alias("city"), F.lit(True).alias("is_total"), *TOTAL_COLUMNS
        )
        cities = city_day_totals(self.facts, totals).select("day", "city", F.lit(False).alias("is_total"), *TOTAL_COLUMNS)
        both = fleet.unionByName(cities)
        if self.materialize:
            # One job writes the small table into the shared checkpoint folder;
            # every report table then reads it back.
            spark = self.facts.sparkSession
            path = scratch_path(spark, "day_totals")
            both.write.parquet(path)
            both = spark.read.schema(both.schema).parquet(path)
        return both

    @cached_property
    def spine(self) -> DataFrame:
        if self.report_dates is not None:
            return self.report_dates.select("report_date").distinct()
        if self.materialize:
            return self.fleet_totals.select(F.col("day").alias("report_date"))
        # Lazily, a scan of the day column alone, not another branch over the totals.
        return day_spine(self.facts, "report_date")

    @cached_property
    def city_totals(self) -> DataFrame:
        return self.day_totals.where(~F.col("is_total")).select("day", "city", *TOTAL_COLUMNS)

    @cached_property
    def fleet_totals(self) -> DataFrame:
        return self.day_totals.where(F.col("is_total")).select("day", *TOTAL_COLUMNS)

    @cached_property
    def scope_totals(self) -> DataFrame:
        """The day totals keyed by (day, scope, is_total), scope ``all`` for the fleet."""
        scope = F.when(F.col("is_total"), F.lit(FLEET_SCOPE)).otherwise(F.col("city"))
        return self.day_totals.select("day", scope.alias("scope"), "is_total", *TOTAL_COLUMNS)

    # -- KPI tables -----------------------------------------------------------
    @cached_property
    def daily_kpis(self) -> DataFrame:
        return with_kpis(self.fleet_totals, ["day"])

    @cached_property
    def daily_scope_kpis(self) -> DataFrame:
        return with_kpis(self.scope_totals, ["day", "scope", "is_total"])

    @cached_property
    def scope_kpi_changes(self) -> DataFrame:
        return with_changes(self.daily_scope_kpis, ["scope", "is_total"])

    @cached_property
    def scope_week_over_week(self) -> DataFrame:
        return with_offset_changes(self.daily_scope_kpis, ["scope", "is_total"], 7, "week_ago", "wow")

    @cached_property
    def city_metrics(self) -> DataFrame:
        return city_metrics_from_totals(self.city_totals)

    @cached_property
    def city_rider_counts(self) -> DataFrame:
        return rider_counts_from_totals(self.city_totals)

    @cached_property
    def city_changes(self) -> DataFrame:
        return with_changes(with_kpis(self.city_totals, ["day", "city"]), ["city"]).select(
            "report_date", "city", *CHANGE_COLUMNS
        )

    @cached_property
    def kpi_changes(self) -> DataFrame:
        changes = with_changes(with_kpis(self.fleet_totals, ["day"]), [])
        return changes.join(self.spine, "report_date", "left_semi")

    @cached_property
    def city_report(self) -> DataFrame:
        return city_report_from_totals(self.city_totals, self.spine, self.window_days)

    @cached_property
    def city_previous_day(self) -> DataFrame:
        """Per (report date, city with rows): the city's earnings and active riders on D-1 (0 if none)."""
        w = Window.partitionBy("city").orderBy(F.unix_date(F.col("day"))).rangeBetween(-1, -1)
        return self.city_totals.select(
            F.col("day").alias("report_date"),
            "city",
            F.coalesce(F.max("G").over(w), F.lit(0)).cast("decimal(28,6)").alias("earnings_yday"),
            F.coalesce(F.max("V").over(w), F.lit(0)).cast("bigint").alias("active_riders_yday"),
        )

    # -- trend tables ---------------------------------------------------------
    @cached_property
    def earnings_trend(self) -> DataFrame:
        return trend_from_city_totals(self.city_totals, self.spine, self.window_days).select(
            "report_date", "day", "city", "earnings"
        )

    @cached_property
    def trend_with_total(self) -> DataFrame:
        return with_totals(self.earnings_trend)

    @cached_property
    def trend_series(self) -> DataFrame:
        return series_from_trend(self.trend_with_total)

    @cached_property
    def trend_context(self) -> DataFrame:
        city_days = self.city_totals.select(F.col("day").alias("report_date"), "city")
        return context_from_trend(self.earnings_trend, city_days)
