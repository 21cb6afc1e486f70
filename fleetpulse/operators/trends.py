"""Seven-day earnings trends, their endpoints and extrema, and the city report.

Trends never explode the facts: each (day, city) aggregate row is copied to
the ``n`` report dates whose window holds it (``day .. day + n - 1``), and an
equi-join with the report-date spine drops dates past the last fact day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.rounding import r0_exact, trunc_long
from fleetpulse.functions.text import compact_money, day_label
from fleetpulse.operators.kpis import (
    CHANGE_COLUMNS,
    CITY_METRICS_SELECT_SQL,
    SCOPE_KPI_CHANGES_BODY_SQL,
    SCOPE_TOTALS_SQL,
    KPI_SELECT_SQL,
    city_day_totals,
    city_metrics_from_totals,
    day_spine,
    rider_day_totals,
    with_changes,
    with_kpis,
)
from fleetpulse.storage import staged

WINDOW_DAYS = 7
TOTAL_LABEL = "All Cities"


def trend_from_city_totals(city_totals: DataFrame, spine: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    per_date = city_totals.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), n - 1))).alias("report_date"),
        "day",
        "city",
        F.col("G").alias("earnings"),
    )
    return per_date.join(spine, "report_date").where(F.col("earnings") > 0)


def earnings_trend(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """GMV per (report date, day, city) over ``[D - n + 1, D]``, keeping only sums above 0."""
    # Riders do not matter here: one sum per (day, city), combined before the shuffle.
    totals = facts.groupBy("day", "city").agg(F.sum(F.coalesce("gmv", F.lit(0))).cast("decimal(28,6)").alias("G"))
    return trend_from_city_totals(totals, day_spine(facts, "report_date"), n).select(
        "report_date", "day", "city", "earnings"
    )


def with_totals(trend: DataFrame) -> DataFrame:
    """Append an ``All Cities`` point per (report date, day), summed from the kept city points."""
    cities = trend.select("report_date", "day", "city", F.lit(False).alias("is_total"), "earnings")
    totals = trend.groupBy("report_date", "day").agg(F.sum("earnings").cast("decimal(28,6)").alias("earnings"))
    totals = totals.select("report_date", "day", F.lit(TOTAL_LABEL).alias("city"), F.lit(True).alias("is_total"), "earnings")
    return cities.unionByName(totals)


def trend_with_total(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """The earnings trend with an all-cities line per day."""
    return with_totals(earnings_trend(facts, n))


def context_from_trend(trend: DataFrame, city_days: DataFrame) -> DataFrame:
    """First/last trend-day earnings (truncated) and direction for each (report date, city) on ``city_days``."""
    ends = trend.groupBy("report_date", "city").agg(
        trunc_long(F.min_by("earnings", "day")).alias("first_day_earnings"),
        trunc_long(F.max_by("earnings", "day")).alias("last_day_earnings"),
    )
    out = city_days.join(ends, ["report_date", "city"], "left").fillna(
        {"first_day_earnings": 0, "last_day_earnings": 0}
    )
    direction = (
        F.when(F.col("last_day_earnings") > F.col("first_day_earnings"), F.lit("upward"))
        .when(F.col("last_day_earnings") < F.col("first_day_earnings"), F.lit("downward"))
        .otherwise(F.lit("flat"))
    )
    return out.select("report_date", "city", "first_day_earnings", "last_day_earnings", direction.alias("trend_direction"))


def trend_context(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Per (report date, city with rows on it): trend endpoints and direction."""
    totals = city_day_totals(facts)
    trend = trend_from_city_totals(totals, day_spine(facts, "report_date"), n)
    city_days = totals.select(F.col("day").alias("report_date"), "city")
    return context_from_trend(trend, city_days)


def trend_extrema(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Flag peak and trough days of each trend series; ties are all flagged, peak wins."""
    points = trend_with_total(facts, n).select(
        "report_date", "day", "city", "is_total", r0_exact(F.col("earnings")).alias("value")
    )
    series = Window.partitionBy("report_date", "city", "is_total")
    is_peak = F.col("value") == F.max("value").over(series)
    is_trough = (F.col("value") == F.min("value").over(series)) & ~is_peak
    return points.select("*", is_peak.alias("is_peak"), is_trough.alias("is_trough"))


def series_from_trend(trend_total: DataFrame) -> DataFrame:
    """Align every series of a report date on the same sorted days; gaps are null."""
    points = trend_total.select(
        "report_date", F.col("city").alias("series"), "day", r0_exact(F.col("earnings")).alias("value")
    )
    days = points.groupBy("report_date").agg(F.array_sort(F.collect_set("day")).alias("days"))
    series = points.groupBy("report_date", "series").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "value"))).alias("by_day")
    )
    return series.join(days, "report_date").select(
        "report_date",
        "series",
        "days",
        F.transform("days", day_label).alias("labels"),
        F.transform("days", lambda d: F.try_element_at(F.col("by_day"), d)).alias("values"),
    )


def trend_series(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Chart-ready trend lines per report date: days, labels and aligned values."""
    return series_from_trend(trend_with_total(facts, n))


def city_supply_earnings(facts: DataFrame) -> DataFrame:
    """Per (report date, city with rows): earnings, active riders and a compact money label."""
    return supply_from_city_totals(city_day_totals(facts))


def supply_from_city_totals(city_totals: DataFrame) -> DataFrame:
    return city_totals.select(
        F.col("day").alias("report_date"),
        "city",
        F.col("G").alias("earnings"),
        F.col("V").alias("active_riders"),
        compact_money(F.col("G")).alias("label"),
    )


CITY_METRIC_COLUMNS = [
    "earnings",
    "accepted",
    "net_orders",
    "rider_rejected",
    "login_hrs_mean",
    "total_riders",
    "active_riders",
    "active_pct",
    "avg_earnings",
    "avg_trips",
    "missed_orders",
    "completion_pct",
]
CITY_REPORT_COLUMNS = [
    "report_date",
    "city",
    *CITY_METRIC_COLUMNS,
    *CHANGE_COLUMNS,
    "first_day_earnings",
    "last_day_earnings",
    "trend_direction",
]


def city_report_from_totals(city_totals: DataFrame, spine: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    metrics = city_metrics_from_totals(city_totals).withColumnRenamed("day", "report_date")
    changes = with_changes(with_kpis(city_totals, ["day", "city"]), ["city"]).select(
        "report_date", "city", *CHANGE_COLUMNS
    )
    trend = trend_from_city_totals(city_totals, spine, n)
    context = context_from_trend(trend, metrics.select("report_date", "city"))
    return metrics.join(changes, ["report_date", "city"]).join(context, ["report_date", "city"]).select(
        *CITY_REPORT_COLUMNS
    )


def city_report_for_dates(facts: DataFrame, dates: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """City report of the given report dates, from the facts of their windows.

    It needs the totals of cities only, not those of the fleet. They are written once, as several branches read them.
    """
    report = city_report_from_totals(staged(city_day_totals(facts), "day_totals"), dates, n)
    return report.join(dates, "report_date", "left_semi")


def city_report(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Per (report date, city with rows): city metrics, day-over-day changes and trend endpoints."""
    totals = city_day_totals(facts, rider_day_totals(facts))
    return city_report_from_totals(totals, day_spine(facts, "report_date"), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``rider_days``).
# ---------------------------------------------------------------------------

TREND_CTES_SQL = f"""
WITH {SCOPE_TOTALS_SQL},
rd AS (SELECT day AS report_date FROM spine),
trend AS (
    SELECT rd.report_date, c.day, c.scope AS city, CAST(c.G AS DECIMAL(28, 6)) AS earnings
    FROM rd JOIN city c ON c.day BETWEEN rd.report_date - {WINDOW_DAYS - 1} AND rd.report_date
    WHERE c.G > 0
),
twt AS (
    SELECT report_date, day, city, FALSE AS is_total, earnings FROM trend
    UNION ALL
    SELECT report_date, day, '{TOTAL_LABEL}', TRUE, CAST(SUM(earnings) AS DECIMAL(28, 6)) FROM trend GROUP BY report_date, day
),
ctx AS (
    SELECT c.day AS report_date, c.scope AS city,
           COALESCE(CAST(trunc(e.f) AS BIGINT), 0) AS first_day_earnings,
           COALESCE(CAST(trunc(e.l) AS BIGINT), 0) AS last_day_earnings
    FROM city c LEFT JOIN (
        SELECT report_date, city, arg_min(earnings, day) AS f, arg_max(earnings, day) AS l
        FROM trend GROUP BY report_date, city
    ) e ON e.report_date = c.day AND e.city = c.scope
),
context AS (
    SELECT *, CASE WHEN last_day_earnings > first_day_earnings THEN 'upward'
                   WHEN last_day_earnings < first_day_earnings THEN 'downward' ELSE 'flat' END AS trend_direction
    FROM ctx
)
"""

EARNINGS_TREND_SQL = TREND_CTES_SQL + "SELECT report_date, day, city, earnings FROM trend"

TREND_WITH_TOTAL_SQL = TREND_CTES_SQL + "SELECT * FROM twt"

TREND_CONTEXT_SQL = TREND_CTES_SQL + "SELECT * FROM context"

TREND_EXTREMA_SQL = TREND_CTES_SQL + """,
pts AS (SELECT report_date, day, city, is_total, CAST(round_even(earnings, 0) AS BIGINT) AS value FROM twt),
mm AS (SELECT *, MAX(value) OVER w AS hi, MIN(value) OVER w AS lo FROM pts
       WINDOW w AS (PARTITION BY report_date, city, is_total))
SELECT report_date, day, city, is_total, value, value = hi AS is_peak, value = lo AND value <> hi AS is_trough FROM mm
"""

TREND_SERIES_SQL = TREND_CTES_SQL + """,
pts AS (SELECT report_date, city AS series, day, CAST(round_even(earnings, 0) AS BIGINT) AS v FROM twt),
dd AS (SELECT DISTINCT report_date, day FROM pts),
ss AS (SELECT DISTINCT report_date, series FROM pts),
grid AS (
    SELECT ss.report_date, ss.series, dd.day, pts.v
    FROM ss JOIN dd USING (report_date) LEFT JOIN pts USING (report_date, series, day)
)
SELECT report_date, series, list(day ORDER BY day) AS days,
       list(strftime(day, '%b %d (%a)') ORDER BY day) AS labels, list(v ORDER BY day) AS "values"
FROM grid GROUP BY report_date, series
"""

CITY_SUPPLY_EARNINGS_SQL = f"""
WITH {SCOPE_TOTALS_SQL}
SELECT day AS report_date, scope AS city, CAST(G AS DECIMAL(28, 6)) AS earnings, V AS active_riders,
       CASE WHEN CAST(G AS DOUBLE) >= 100000 THEN printf('%.1f', CAST(G AS DOUBLE) / 100000) || 'L'
            ELSE printf('%.1f', CAST(G AS DOUBLE) / 1000) || 'K' END AS label
FROM scopes WHERE NOT is_total
"""

CITY_REPORT_CTES_SQL = TREND_CTES_SQL + f""",
kpis AS (SELECT day, scope, is_total, {KPI_SELECT_SQL} FROM scopes),
changes AS ({SCOPE_KPI_CHANGES_BODY_SQL}),
metrics AS ({CITY_METRICS_SELECT_SQL}),
report AS (
    SELECT m.day AS report_date, m.city, m.* EXCLUDE (day, city),
           {", ".join("ch." + c for c in CHANGE_COLUMNS)},
           context.first_day_earnings, context.last_day_earnings, context.trend_direction
    FROM metrics m
    JOIN changes ch ON ch.report_date = m.day AND ch.scope = m.city AND NOT ch.is_total
    JOIN context ON context.report_date = m.day AND context.city = m.city
)
"""

CITY_REPORT_SQL = CITY_REPORT_CTES_SQL + "SELECT * FROM report"
