"""Data-quality views of the fact table and approximate KPIs for long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.text import WHITESPACE, strip_ws
from fleetpulse.operators.kpis import FLEET_SCOPE, KPI_NAMES, day_spine, kpi_columns


def _m(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def capped_completion_days(facts: DataFrame) -> DataFrame:
    """City-days where completed trips exceed accepted orders, so completion is capped at 100%."""
    over = _m("net_orders") > _m("accepted_pings")
    agg = facts.groupBy("day", "city").agg(
        F.sum(_m("accepted_pings")).cast("decimal(28,6)").alias("accepted"),
        F.sum(_m("net_orders")).cast("decimal(28,6)").alias("net_orders"),
        F.count_distinct(F.when(over, F.col("mobile"))).alias("riders_over"),
    )
    raw = F.col("net_orders").cast("double") / F.greatest(F.col("accepted").cast("double"), F.lit(1.0)) * 100.0
    return agg.where(F.col("net_orders") > F.col("accepted")).select(
        "day", "city", "accepted", "net_orders", raw.alias("completion_raw"), "riders_over"
    )


def city_day_gaps(facts: DataFrame) -> DataFrame:
    """Days on which a city of the history has no facts, with the length of each gap.

    The span is the first to the last fact day of the whole table. It reaches
    each city through a window over the one-row-per-city bounds table, so the
    (city, day) grid is generated per city without a cross join.
    """
    present = facts.select("city", "day").distinct()
    per_city = present.groupBy("city").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    everyone = Window.partitionBy()
    spans = per_city.select("city", F.min("first").over(everyone).alias("lo"), F.max("last").over(everyone).alias("hi"))
    grid = spans.select("city", F.explode(F.sequence("lo", "hi")).alias("day"))
    missing = grid.join(present, ["city", "day"], "left_anti")
    day_no = F.unix_date(F.col("day"))
    run = day_no - F.row_number().over(Window.partitionBy("city").orderBy(day_no))
    length = F.count(F.lit(1)).over(Window.partitionBy("city", "run"))
    return missing.withColumn("run", run).select("city", "day", length.alias("gap_length"))


def cross_city_riders(facts: DataFrame) -> DataFrame:
    """Riders with facts in more than one city on the same day."""
    agg = facts.groupBy("day", "mobile").agg(
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(_m("gmv")).cast("decimal(28,6)").alias("gmv"),
    )
    return agg.where(F.size("cities") >= 2)


def mobile_variants(facts: DataFrame) -> DataFrame:
    """Phone numbers stored in several spellings that differ only by surrounding white space."""
    agg = facts.groupBy(strip_ws(F.col("mobile")).alias("mobile_trimmed")).agg(
        F.array_sort(F.collect_set("mobile")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("day").alias("days"),
    )
    return agg.where(F.size("variants") >= 2)


APPROX_RSD = 0.01


def _approx_scope_totals(facts: DataFrame, rsd: float) -> DataFrame:
    """Per (day, scope): exact sums and HyperLogLog++ estimates of T and V, fleet and cities in one pass."""
    exprs = [
        F.sum(_m("gmv")).cast("decimal(28,6)").alias("G"),
        F.sum(_m("accepted_pings")).cast("decimal(28,6)").alias("A"),
        F.sum(_m("net_orders")).cast("decimal(28,6)").alias("N"),
        F.approx_count_distinct("mobile", rsd).alias("T"),
        F.approx_count_distinct(F.when(F.col("gmv") > 0, F.col("mobile")), rsd).alias("V"),
    ]
    is_total = F.grouping("city") == 1
    scopes = facts.groupingSets([["day"], ["day", "city"]], "day", "city").agg(*exprs, is_total.alias("is_total"))
    scope = F.when(F.col("is_total"), F.lit(FLEET_SCOPE)).otherwise(F.col("city"))
    totals = scopes.select("day", scope.alias("scope"), "is_total", "G", "A", "N", "T", "V")
    empty_days = day_spine(facts).join(facts.select("day").distinct(), "day", "left_anti")
    zeros = [F.lit(0).cast(totals.schema[c].dataType).alias(c) for c in ("G", "A", "N", "T", "V")]
    return totals.unionByName(empty_days.select("day", F.lit(FLEET_SCOPE).alias("scope"), F.lit(True).alias("is_total"), *zeros))


def approx_active_riders(facts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct total and active riders per day, fleet and city.

    One pass with mergeable HyperLogLog++ sketches: no shuffle by rider, and
    the estimate does not depend on row order or partitioning.
    """
    return _approx_scope_totals(facts, rsd).select(
        "day", "scope", F.col("T").alias("total_riders_approx"), F.col("V").alias("active_riders_approx")
    )


def approx_daily_kpis(facts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Fleet and city daily KPIs with estimated rider counts; sums stay exact."""
    return _approx_scope_totals(facts, rsd).select("day", "scope", "is_total", *kpi_columns()).select(
        "day", "scope", "is_total", *KPI_NAMES
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``rider_days``).
# ---------------------------------------------------------------------------

CROSS_CITY_RIDERS_SQL = """
SELECT day, mobile, list_sort(list(DISTINCT city)) AS cities, COUNT(*) AS rows,
       CAST(SUM(COALESCE(gmv, 0)) AS DECIMAL(28, 6)) AS gmv
FROM rider_days GROUP BY day, mobile HAVING COUNT(DISTINCT city) >= 2
"""

MOBILE_VARIANTS_SQL = """
SELECT trim(mobile, '{ws}') AS mobile_trimmed, list_sort(list(DISTINCT mobile)) AS variants, COUNT(*) AS rows,
       COUNT(DISTINCT day) AS days
FROM rider_days GROUP BY trim(mobile, '{ws}') HAVING COUNT(DISTINCT mobile) >= 2
""".replace("{ws}", WHITESPACE.replace("'", "''"))

CAPPED_COMPLETION_DAYS_SQL = """
SELECT day, city, CAST(SUM(COALESCE(accepted_pings, 0)) AS DECIMAL(28, 6)) AS accepted,
       CAST(SUM(COALESCE(net_orders, 0)) AS DECIMAL(28, 6)) AS net_orders,
       CAST(SUM(COALESCE(net_orders, 0)) AS DOUBLE) / GREATEST(CAST(SUM(COALESCE(accepted_pings, 0)) AS DOUBLE), 1) * 100
           AS completion_raw,
       COUNT(DISTINCT CASE WHEN COALESCE(net_orders, 0) > COALESCE(accepted_pings, 0) THEN mobile END) AS riders_over
FROM rider_days GROUP BY day, city
HAVING SUM(COALESCE(net_orders, 0)) > SUM(COALESCE(accepted_pings, 0))
"""

CITY_DAY_GAPS_SQL = """
WITH present AS (SELECT DISTINCT city, day FROM rider_days),
per_city AS (SELECT city, MIN(day) AS first, MAX(day) AS last FROM present GROUP BY city),
spans AS (SELECT city, MIN(first) OVER () AS lo, MAX(last) OVER () AS hi FROM per_city),
grid AS (
    SELECT city, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
missing AS (SELECT g.city, g.day FROM grid g ANTI JOIN present p ON p.city = g.city AND p.day = g.day),
runs AS (SELECT city, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT city, day, COUNT(*) OVER (PARTITION BY city, run) AS gap_length FROM runs
"""
