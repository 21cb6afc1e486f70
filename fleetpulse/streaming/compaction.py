"""Folding the arrivals of settled days into one clean set per day.

Arrived rows are only ever added, so reading a day means choosing the first row per rider and time among all that ever
came. Once a day is settled, these first rows are written beside the arrivals as one set. Readers take this set and
only what arrived after it: a late row that comes first still wins. Arrivals stay where they are, and a set counts once
it is complete, so nothing is lost if the work stops halfway.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.cleaning import ORDER_KEY, coerced_rows, first_rows
from fleetpulse.operators.trends import WINDOW_DAYS
from fleetpulse.sources.tables import MEASURES
from fleetpulse.storage import read_version, write_version

ROW = ["ts", "day", "city", "mobile", *MEASURES, *ORDER_KEY, "synced_at"]


def first_arrivals(rows: DataFrame, columns: Sequence[str] = (*MEASURES, "synced_at")) -> DataFrame:
    """The facts among arrived rows, each with its place in the export, its city and these ``columns``.

    All of them are shuffled to find the first rows, so name only what is needed. ``synced_at`` is null for a row that
    comes from a clean set.
    """
    return first_rows(rows, ["city", *columns], ["mobile", "ts", "day"])


def current_rows(arrived: DataFrame, path: str) -> DataFrame:
    """``arrived`` rows with those that the clean sets at ``path`` stand for replaced by these sets."""
    folded = read_version(arrived.sparkSession, path)
    if folded is None:
        return arrived.select(*ROW)
    days = folded.groupBy("day").agg(F.max("folded_until").alias("folded_until"))
    later = arrived.join(days, "day", "left").where("folded_until is null or synced_at >= folded_until")
    clean = folded.withColumn("synced_at", F.lit(None).cast("timestamp_ntz"))
    return later.select(*ROW).unionByName(clean.select(*ROW))


def compact(arrived: DataFrame, path: str, until: dt.datetime, n: int = WINDOW_DAYS) -> None:
    """Fold what had arrived before ``until``, for all days before the ``n`` days that end there, into clean sets at ``path``.

    Earlier sets are folded in, not made again from their arrivals. Other days are left alone. Repeating it changes nothing.
    """
    settled = F.col("day") < F.lit(until.date() - dt.timedelta(days=n))
    rows = current_rows(arrived.where(settled), path).where(settled & (F.col("synced_at").isNull() | (F.col("synced_at") < F.lit(until))))
    facts = first_arrivals(rows).drop("synced_at", "copies").withColumn("folded_until", F.lit(until).cast("timestamp_ntz"))
    write_version(facts, path, "day", rows.select("day").distinct())


def compaction_report(yard_tabs: DataFrame, tab_rows: DataFrame, folder: str, until: dt.datetime, n: int = WINDOW_DAYS) -> DataFrame:
    """Store an export in the order of its arrival, compacting at ``until``, and count what this did to each settled day.

    ``stored_rows`` had arrived by then and became ``compacted_rows``; of these, ``replaced_rows`` have given way to some
    of the ``late_rows`` since. ``facts`` are those that the store holds at the end.
    """
    spark, late = tab_rows.sparkSession, F.col("synced_at") >= F.lit(until)
    rows = coerced_rows(yard_tabs, tab_rows).select(*ROW)

    def store(part: DataFrame) -> DataFrame:
        part.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(f"{folder}/arrived")
        return spark.read.schema(rows.schema).parquet(f"{folder}/arrived")

    compact(store(rows.where(~late)), f"{folder}/clean", until, n)
    arrived = store(rows.where(late))
    settled = F.col("day") < F.lit(until.date() - dt.timedelta(days=n))

    arrivals = arrived.where(settled).select("day", "tab_id", "row_ord", late.alias("late")).distinct().groupBy("day")
    counts = arrivals.agg(F.count(F.when(~F.col("late"), 1)).alias("stored_rows"), F.count(F.when(F.col("late"), 1)).alias("late_rows"))
    clean = read_version(spark, f"{folder}/clean").groupBy("day").agg(F.count(F.lit(1)).alias("compacted_rows"))
    facts = first_arrivals(current_rows(arrived, f"{folder}/clean").where(settled)).groupBy("day")
    kept = facts.agg(F.count(F.lit(1)).alias("facts"), F.count(F.when(F.col("synced_at").isNull(), 1)).alias("kept"))
    joined = counts.join(clean, "day", "left").join(kept, "day").fillna({"compacted_rows": 0})
    replaced = (F.col("compacted_rows") - F.col("kept")).alias("replaced_rows")
    return joined.select("day", "stored_rows", "compacted_rows", "late_rows", replaced, "facts")
