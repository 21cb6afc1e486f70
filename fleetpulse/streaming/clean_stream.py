"""Streaming clean: tab rows arrive continuously; facts and KPI tables stay current.

Source: ``tab_rows`` files landing in a folder, read with ``readStream`` in
arrival order; ``yard_tabs`` is a static table (the tab catalog).

Each micro-batch (``foreachBatch``):

1. routes and parses its rows as the batch cleaner does, and appends the rows
   rejected at arrival to the quarantine;
2. appends every row of a loadable tab, with its cells and its place in the export, to
   the day-partitioned parts of the fact store (rows with an unreadable date to a part without a day, which is not read);
3. optionally writes the daily KPIs of the touched days and the city report of
   every report date whose window holds a touched day, as new versions.

Facts are the first row per rider and timestamp in (workbook, tab, row) order
over all parts, chosen when they are read: a late row that comes first replaces
an earlier one, and rows delivered twice change nothing. No stored row is ever
rewritten, so a batch may stop anywhere and run again. Settled days can be folded into
clean sets (see :mod:`fleetpulse.streaming.compaction`), which spares reads the choice. Rows that lost to another
one are read back as duplicates of the quarantine.

The parts are the state: no streaming state store grows with the number of keys.
Stream progress lives in the checkpoint folder; restarting from it continues with
the files not yet committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.parsing import coerce_numbers, parse_date
from fleetpulse.operators.cleaning import ORDER_KEY, first_rows
from fleetpulse.operators.kpis import KPI_NAMES, daily_scope_kpis, day_spine, scope_kpis_for_days
from fleetpulse.operators.model import ReportModel
from fleetpulse.operators.store import window_days
from fleetpulse.operators.trends import CITY_REPORT_COLUMNS, WINDOW_DAYS, city_report_for_dates
from fleetpulse.sources.tables import FACT_COLUMNS, MEASURES
from fleetpulse.sources.tabs import REPORT_FIELDS, cell_at, tab_catalog
from fleetpulse.storage import read_version, write_version
from fleetpulse.streaming.compaction import compact, current_rows, first_arrivals

TAB_ROWS_SCHEMA = "tab_id bigint, row_ord bigint, cells array<string>, synced_at timestamp_ntz"
PART_SCHEMA = (
    "ts timestamp_ntz, city string, mobile string, gmv decimal(18,6), rides decimal(18,6), "
    "total_pings decimal(18,6), accepted_pings decimal(18,6), rider_busy_pings decimal(18,6), "
    "rider_rejected decimal(18,6), net_orders decimal(18,6), login_hrs decimal(18,6), "
    "workbook_id bigint, tab_ord int, row_ord bigint, tab_id bigint, synced_at timestamp_ntz, cells array<string>, day date"
)
# The measures that the daily KPIs and the city report sum up.
SUMMED = ["gmv", "accepted_pings", "rider_rejected", "net_orders", "login_hrs"]
QUARANTINE_SCHEMA = "tab_id bigint, row_ord bigint, reason string, cells array<string>"


@dataclass
class StreamPaths:
    """Output layout under one folder."""

    root: str

    @property
    def facts(self) -> str:
        return f"{self.root}/facts"

    @property
    def clean_days(self) -> str:
        return f"{self.root}/clean_days"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def daily_kpis(self) -> str:
        return f"{self.root}/daily_scope_kpis"

    @property
    def city_report(self) -> str:
        return f"{self.root}/city_report"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _read_parts(spark: SparkSession, path: str, schema: str, folders: str = "") -> DataFrame:
    """The appended rows at ``path`` (none before the first batch), or those of its ``folders``, given as a pattern."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path + folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _texts(days: DataFrame) -> list[str]:
    """The days of a table with one column, as text: Python has no date for the year 0, which a typing error can give."""
    return [row[0] for row in days.select(F.col(days.columns[0]).cast("string")).collect()]


def _arrived(spark: SparkSession, paths: StreamPaths, days: DataFrame | None = None) -> DataFrame:
    """Every stored row with a readable date; with ``days``, only the folders of these days are listed and read."""
    folders = "" if days is None else f"/day={{{','.join(_texts(days))}}}"
    return _read_parts(spark, paths.facts, PART_SCHEMA, folders).where("day is not null")


def _facts(parts: DataFrame) -> DataFrame:
    return first_rows(parts, ["city", *MEASURES], ["mobile", "ts", "day"])


def read_stream_facts(
    spark: SparkSession, paths: StreamPaths, days: DataFrame | None = None, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """The current facts, with the columns of ``rider_days``, or only some of its ``measures``.

    With ``days`` (column ``day``), only those of these days.
    """
    rows = current_rows(_arrived(spark, paths, days), paths.clean_days)
    if days is not None:  # before the first rows are chosen, so that rows of other days are not shuffled
        rows = rows.join(days, "day", "left_semi")
    return first_arrivals(rows, measures).select(*[c for c in FACT_COLUMNS if c not in MEASURES or c in measures])


def _listed(spark: SparkSession, days: Iterable[str], column: str) -> DataFrame:
    """The ``days`` as a table of one ``column``."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(sorted(days)).cast("array<date>")).alias(column))


def compact_stream_facts(spark: SparkSession, paths: StreamPaths, until: dt.datetime) -> None:
    """Fold the parts of settled days, as far as they had arrived before ``until``; may run beside the stream.

    Rows of these days that the stream stores later must have arrived from ``until`` on.
    """
    compact(_arrived(spark, paths), paths.clean_days, until)


def read_stream_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every row that arrived and is not a fact, once, with the reason: rejected at arrival, or a duplicate."""
    parts = _arrived(spark, paths)
    key = ["tab_id", "row_ord"]
    lost = parts.join(_facts(parts).select(*key), key, "left_anti").select(*key, F.lit("duplicate").alias("reason"), "cells")
    return _read_parts(spark, paths.quarantine, QUARANTINE_SCHEMA).unionByName(lost).distinct()


class BatchWriter:
    """The ``foreachBatch`` function of the streaming clean."""

    def __init__(self, yard_tabs: DataFrame, paths: StreamPaths, kpis: bool = False, city_report: bool = False,
                 window_days: int = WINDOW_DAYS):
        fields = [f"p_{c}" for c, _ in REPORT_FIELDS]
        self.catalog = tab_catalog(yard_tabs).select("tab_id", "workbook_id", "tab_ord", "city", "loadable", *fields)
        self.paths = paths
        self.kpis = kpis
        self.city_report = city_report
        self.window_days = window_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.join(self.catalog, "tab_id", "left")
        ts = F.when(F.col("loadable"), parse_date(cell_at("p_date_text")))
        reason = (
            F.when(F.col("city").isNull(), F.lit("unrouted_tab"))
            .when(~F.col("loadable"), F.lit("missing_column"))
            .when(ts.isNull(), F.lit("bad_date"))
        )
        rejected = rows.select("tab_id", "row_ord", reason.alias("reason"), "cells").where(F.col("reason").isNotNull())
        # Rows with an unreadable date get no day and are skipped on reading: a filter on the date would read it twice.
        dated = rows.where("loadable").withColumn("ts", ts)
        numbers = coerce_numbers([cell_at(f"p_{m}", missing_as_empty=False) for m in MEASURES])
        parsed = dated.withColumn("numbers", numbers).select(
            "ts",
            F.to_date("ts").alias("day"),
            "city",
            cell_at("p_mobile").alias("mobile"),
            *[F.col("numbers")[i].alias(m) for i, m in enumerate(MEASURES)],
            *ORDER_KEY,
            F.col("synced_at").cast("timestamp_ntz").alias("synced_at"),
            "cells",
        )
        stored = parsed.hint("rebalance", F.col("day"))
        touched = Observation() if self.kpis or self.city_report else None
        if touched is not None:
            # The touched days are noted while the rows are stored, as finding them later would parse the batch again.
            # This stands after the shuffle: Spark drops what comes before it, and the note with it, if no row is left.
            stored = stored.observe(touched, F.collect_set(F.col("day").cast("string")).alias("days"))
        # The two tables are independent: write them as concurrent jobs.
        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(rejected.write.mode("append").parquet, self.paths.quarantine)
            stored.write.mode("append").partitionBy("day").parquet(self.paths.facts)
            pending.result()
        if touched is not None and (days := touched.get["days"]):
            self._write_tables(spark, _listed(spark, days, "day"))

    def _write_tables(self, spark: SparkSession, touched: DataFrame) -> None:
        """Write the KPIs and city reports that the ``touched`` days change."""
        if self.kpis:
            facts = read_stream_facts(spark, self.paths, touched, SUMMED)
            write_version(scope_kpis_for_days(facts, touched), self.paths.daily_kpis, "day", touched)
        if self.city_report:
            n = self.window_days
            dates = touched.select(F.explode(F.sequence("day", F.date_add("day", n - 1))).alias("report_date")).distinct()
            dates = _listed(spark, _texts(dates), "report_date")  # used several times
            facts = read_stream_facts(spark, self.paths, window_days(dates, n), SUMMED)
            write_version(city_report_for_dates(facts, dates, n), self.paths.city_report, "report_date", dates)


def start_clean_stream(
    spark: SparkSession,
    yard_tabs: DataFrame,
    landing_dir: str,
    out_dir: str,
    max_files_per_trigger: int = 1,
    kpis: bool = False,
    city_report: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming clean over ``landing_dir``; outputs and checkpoint go under ``out_dir``.

    With ``available_now`` the query processes every file present, in
    batches of ``max_files_per_trigger`` files, and then stops; otherwise it
    keeps polling the folder. Each batch recomputes the tables of the days it
    touches, late rows included, so a large backlog is best taken in few
    batches of many files, which are also parsed in parallel.
    """
    paths = StreamPaths(out_dir.rstrip("/"))
    source = (
        spark.readStream.schema(TAB_ROWS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = (
        source.writeStream.foreachBatch(BatchWriter(yard_tabs, paths, kpis, city_report))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_kpis(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The streamed daily KPIs, with zero fleet rows for days between the first and the last that never received a row."""
    table = read_version(spark, paths.daily_kpis)
    if table is None:
        return daily_scope_kpis(read_stream_facts(spark, paths))
    table = table.select("day", "scope", "is_total", *KPI_NAMES)
    present = table.where("is_total").select("day")
    zeros = day_spine(present).join(present, "day", "left_anti").select(
        "day",
        F.lit("all").alias("scope"),
        F.lit(True).alias("is_total"),
        *[F.lit(0.0 if k == "completion" else 0).cast("double" if k == "completion" else "bigint").alias(k) for k in KPI_NAMES],
    )
    return table.unionByName(zeros)


def read_stream_city_report(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The streamed city report. It has rows only for cities with facts on the report date."""
    table = read_version(spark, paths.city_report)
    if table is None:
        return ReportModel(read_stream_facts(spark, paths)).city_report
    return table.select(*CITY_REPORT_COLUMNS)
