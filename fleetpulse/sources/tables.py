"""Table readers.

Every job reads its inputs through :func:`read_table`, so a deployment can
point the library at any Hadoop-compatible folder holding one Parquet table
per name (a single file ``name.parquet`` or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw workbook export: one row per tab, and one row per sheet row.
YARD_TABS = "yard_tabs"
TAB_ROWS = "tab_rows"
# Stored rider-day facts and the log of report runs.
RIDER_DAYS = "rider_days"
REPORT_RUNS = "report_runs"

MEASURES = [
    "gmv",
    "rides",
    "total_pings",
    "accepted_pings",
    "rider_busy_pings",
    "rider_rejected",
    "net_orders",
    "login_hrs",
]

FACT_COLUMNS = ["ts", "day", "city", "mobile", *MEASURES]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rider-day facts with their documented column order."""
    return read_table(spark, base_dir, RIDER_DAYS).select(*FACT_COLUMNS)
