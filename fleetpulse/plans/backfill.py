"""Backfill: every report table for every report date of a fact history, resumable.

Report dates are processed in chunks of ``chunk_days``. Each chunk is one
distributed job that reads only the facts its dates need and commits every
report table; a progress log under the output folder records finished
chunks, so a rerun after a stop skips them and resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.plans.report import report_date_range, run_report

PROGRESS_DIR = "_backfill_progress"


def _done_chunks(spark, out_dir: str) -> set[str]:
    try:
        log = spark.read.schema("chunk string").json(f"{out_dir}/{PROGRESS_DIR}")
        return {r["chunk"] for r in log.collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def run_backfill(facts: DataFrame, out_dir: str, chunk_days: int = 366) -> list[str]:
    """Write every report table for every report date of ``facts``; returns the chunks written now."""
    spark = facts.sparkSession
    out_dir = out_dir.rstrip("/")
    bounds = facts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    done = _done_chunks(spark, out_dir)
    written = []
    start: dt.date = bounds["lo"]
    while start <= bounds["hi"]:
        end = min(start + dt.timedelta(days=chunk_days - 1), bounds["hi"])
        chunk = f"{start.isoformat()}..{end.isoformat()}"
        if chunk not in done:
            run_report(facts, out_dir, report_date_range(spark, start.isoformat(), end.isoformat()))
            spark.createDataFrame([(chunk,)], "chunk string").coalesce(1).write.mode("append").json(
                f"{out_dir}/{PROGRESS_DIR}"
            )
            written.append(chunk)
        start = end + dt.timedelta(days=1)
    return written
