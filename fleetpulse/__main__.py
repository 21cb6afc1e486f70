"""Command line: run the daily report for one report date.

    python -m fleetpulse --export EXPORT_DIR --out OUT_DIR [--date YYYY-MM-DD]
                         [--mode manual --manual-date YYYY-MM-DD]

(or ``spark-submit fleetpulse/__main__.py`` with the same arguments).

The report date is the ``--date`` given, else the configured manual date
when the mode is exactly ``manual``, else yesterday; a malformed date stops
the run with an error. The raw export is cleaned into facts, and every report
table for that date is written under ``OUT_DIR`` (see ``plans.report``). The
session's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from fleetpulse.operators.runs import MANUAL_MODE, resolve_report_dates
from fleetpulse.plans.report import run_daily_report

RUN_SCHEMA = "run_id bigint, requested_at timestamp_ntz, mode string, cli_date string, manual_date string"


def resolve_date(spark: SparkSession, date: str | None, mode: str, manual_date: str, now: dt.datetime) -> dt.date:
    """Resolve one run's report date with the same rules as the run-log job."""
    run = spark.createDataFrame([(0, now, mode, date, manual_date)], RUN_SCHEMA)
    row = resolve_report_dates(run).first()
    if row["status"] != "ok":
        raise ValueError(f"invalid report date: {date if row['source'] == 'cli' else manual_date!r}")
    return row["report_date"]


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="fleetpulse", description="Run the fleet daily report for one date.")
    parser.add_argument("--export", required=True, help="folder with the yard_tabs and tab_rows tables")
    parser.add_argument("--out", required=True, help="output folder for facts and report tables")
    parser.add_argument("--date", default=None, help="report date, yyyy-M-d")
    parser.add_argument("--mode", default="auto", help=f"'{MANUAL_MODE}' selects --manual-date")
    parser.add_argument("--manual-date", default="", help="configured manual report date")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName("fleetpulse-daily-report").getOrCreate()
    day = resolve_date(spark, args.date, args.mode, args.manual_date, dt.datetime.now())
    run_daily_report(spark, args.export, args.out, day.isoformat(), day.isoformat())
    return day.isoformat()


if __name__ == "__main__":
    sys.exit(0 if main() else 1)
