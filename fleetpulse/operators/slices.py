"""Slices of the fact table: a report window, one day, one scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.kpis import FLEET_SCOPE, day_spine
from fleetpulse.operators.trends import WINDOW_DAYS
from fleetpulse.sources.tables import FACT_COLUMNS


def trailing_window(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Facts of the ``n`` calendar days ending at each report date, keyed by report date.

    Each fact is copied to the report dates ``day .. day + n - 1`` that exist
    in the span; this is the output itself (n rows per fact), so it is not
    used inside the report, which copies daily aggregates instead.
    """
    per_date = facts.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), n - 1))).alias("report_date"), *FACT_COLUMNS
    )
    return per_date.join(day_spine(facts, "report_date"), "report_date").select("report_date", *FACT_COLUMNS)


def window_facts(facts: DataFrame, report_date: str, n: int = WINDOW_DAYS) -> DataFrame:
    """Facts of the ``n`` days ending at one report date (a filter that reaches the Parquet scan)."""
    end = F.to_date(F.lit(report_date))
    return facts.where(F.col("day").between(F.date_sub(end, n - 1), end))


def day_slice(facts: DataFrame, day: str) -> DataFrame:
    """Facts whose timestamp falls on calendar day ``day``, whatever the time of day."""
    start = F.to_date(F.lit(day)).cast("timestamp_ntz")
    end = F.date_add(F.to_date(F.lit(day)), 1).cast("timestamp_ntz")
    return facts.where((F.col("ts") >= start) & (F.col("ts") < end))


def scope_slice(facts: DataFrame, scope: str) -> DataFrame:
    """Facts of one city (exact match), or every fact for the fleet scope ``'all'``."""
    return facts if scope == FLEET_SCOPE else facts.where(F.col("city") == F.lit(scope))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``rider_days``), for the default parameters.
# ---------------------------------------------------------------------------

_FACT_LIST = ", ".join(FACT_COLUMNS)

TRAILING_WINDOW_SQL = f"""
WITH span AS (SELECT MIN(day) AS lo, MAX(day) AS hi FROM rider_days),
dates AS (
    SELECT CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS report_date FROM span
)
SELECT d.report_date, {", ".join("r." + c for c in FACT_COLUMNS)}
FROM dates d JOIN rider_days r ON r.day BETWEEN d.report_date - {WINDOW_DAYS - 1} AND d.report_date
"""


def day_slice_sql(day: str) -> str:
    return (
        f"SELECT {_FACT_LIST} FROM rider_days "
        f"WHERE ts >= TIMESTAMP '{day} 00:00:00' AND ts < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY"
    )


def scope_slice_sql(scope: str) -> str:
    where = "" if scope == FLEET_SCOPE else f" WHERE city = '{scope}'"
    return f"SELECT {_FACT_LIST} FROM rider_days{where}"
