"""Rider retention: who stays active from one report window to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.trends import WINDOW_DAYS


def rider_retention(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Per report date and city: active riders of the ``n``-day window, of the one before, and of both.

    A rider is active on days with positive ``gmv``. Dates without an active rider in either window are left out,
    and ``retention_pct`` is 0 if the earlier window had none.

    Facts are never copied to report dates. Each active day counts its rider in from that day, and out again on the
    next active day or when the day leaves the window; running sums of these steps give the riders of a window.
    Riders of both windows are those of each, less those of the double window.
    """
    active = facts.where(F.col("gmv") > 0).select("city", "mobile", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("city", "mobile").orderBy("day"))

    def step(day: Column, one: int, two: int) -> Column:
        return F.struct(day.alias("day"), F.lit(one).alias("one"), F.lit(two).alias("two"), F.lit(False).alias("in_span"))

    def leaves(days: int) -> Column:
        return F.least(F.date_add("day", days), F.col("following"))

    steps = active.withColumn("following", following).select(
        "city", F.inline(F.array(step(F.col("day"), 1, 1), step(leaves(n), -1, 0), step(leaves(2 * n), 0, -1)))
    )
    everyone = Window.partitionBy()  # one row per city
    spans = facts.groupBy("city").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    span = F.sequence(F.min("first").over(everyone), F.max("last").over(everyone))
    dates = spans.select("city", span.alias("days")).select("city", F.explode("days").alias("day"))
    dates = dates.select("city", "day", F.lit(0).alias("one"), F.lit(0).alias("two"), F.lit(True).alias("in_span"))
    per_day = steps.union(dates).groupBy("city", "day").agg(
        F.sum("one").alias("one"), F.sum("two").alias("two"), F.bool_or("in_span").alias("in_span")
    )
    by_day = Window.partitionBy("city").orderBy("day")
    counts = per_day.where("in_span").select(
        "city", "day", F.sum("one").over(by_day).alias("active_riders"), F.sum("two").over(by_day).alias("either")
    )
    counts = counts.withColumn("previous_riders", F.lag("active_riders", n, 0).over(by_day)).where("either > 0")
    retained = F.col("active_riders") + F.col("previous_riders") - F.col("either")
    share = F.when(F.col("previous_riders") > 0, F.col("retained_riders") * 100.0 / F.col("previous_riders")).otherwise(0.0)
    return counts.withColumn("retained_riders", retained).select(
        F.col("day").alias("report_date"),
        "city",
        "active_riders",
        "previous_riders",
        "retained_riders",
        share.cast("double").alias("retention_pct"),
    )


# Reference SQL (DuckDB, over a view ``rider_days``).
RIDER_RETENTION_SQL = f"""
WITH dates AS (
    SELECT CAST(unnest(generate_series(MIN(day)::TIMESTAMP, MAX(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM rider_days
),
seen AS (
    SELECT report_date, city, mobile, bool_or(day > report_date - {WINDOW_DAYS}) AS now, bool_or(day <= report_date - {WINDOW_DAYS}) AS before
    FROM dates JOIN rider_days ON gmv > 0 AND day > report_date - {2 * WINDOW_DAYS} AND day <= report_date
    GROUP BY report_date, city, mobile
),
counts AS (
    SELECT report_date, city, COUNT(*) FILTER (now) AS active_riders, COUNT(*) FILTER (before) AS previous_riders,
           COUNT(*) FILTER (now AND before) AS retained_riders
    FROM seen GROUP BY report_date, city
)
SELECT *, CASE WHEN previous_riders > 0 THEN retained_riders * 100.0::DOUBLE / previous_riders ELSE 0 END AS retention_pct FROM counts
"""
