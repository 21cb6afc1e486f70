"""Fact store merges, affected report dates, refreshes and versioned report tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from fleetpulse.operators.model import ReportModel
from fleetpulse.sources.tables import FACT_COLUMNS
from fleetpulse.storage import read_version, scratch_path, write_version
from tests.conftest import golden_facts


def keyed(df):
    return {(r["mobile"], r["ts"]): tuple(r[c] for c in FACT_COLUMNS) for r in df.collect()}


def fresh_batch(spark):
    # r1 on 01-10 corrected, a new rider on 01-03, r4 on 01-09 unchanged.
    rows = "2024-01-10,bangalore,r1,1600,14,13,1,9\n2024-01-03,chennai,r9,100,1,1,0,1\n2024-01-09,chennai,r4,1200,10,9,0,9\n"
    return golden_facts(spark, rows)


def files(spark, path):
    return {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path).select("path").collect()}


def test_report_table_rerun_replaces_exactly_its_dates(spark, golden):
    path = scratch_path(spark, "t_report")
    report = ReportModel(golden).city_report
    write_version(report, path, "report_date", ReportModel(golden).spine)
    assert sorted(read_version(spark, path).collect()) == sorted(report.collect())
    before = files(spark, path)
    # Rerun for 01-09 and 01-10 with facts of 01-10 removed: 01-10 is cleared, 01-09 rewritten.
    rerun_dates = spark.createDataFrame([(dt.date(2024, 1, 9),), (dt.date(2024, 1, 10),)], "report_date date")
    trimmed = ReportModel(golden.where(F.col("day") < "2024-01-10")).city_report
    write_version(trimmed, path, "report_date", rerun_dates)
    second = read_version(spark, path)
    want = report.where("report_date < DATE'2024-01-09'").union(trimmed.where("report_date = DATE'2024-01-09'"))
    assert sorted(second.collect()) == sorted(want.collect())
    new = files(spark, path) - before
    assert before < files(spark, path) and all("report_date=2024-01-09" in name for name in new if "/rows/" in name)
    # Writing the same again gives the same table.
    write_version(trimmed, path, "report_date", rerun_dates)
    assert sorted(read_version(spark, path).collect()) == sorted(second.collect())


def test_write_stopped_before_its_commit_leaves_the_table(spark, golden, monkeypatch):
    path = scratch_path(spark, "t_stopped")
    write_version(golden, path, "day")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StructType, "json", stop)  # called after the rows are written, before the commit
        write_version(golden.limit(1), path, "day")
    assert keyed(read_version(spark, path)) == keyed(golden)
    write_version(golden.where("city = 'chennai'"), path, "day")
    assert {r["city"] for r in read_version(spark, path).collect()} == {"chennai"}


def test_tables_without_rows_keep_their_columns(spark, golden):
    path = scratch_path(spark, "t_empty")
    assert read_version(spark, path) is None
    write_version(golden.where("false"), path, "day")
    assert read_version(spark, path).schema == golden.schema
    assert read_version(spark, path).count() == 0


def test_report_of_some_dates_equals_the_full_one(spark, golden):
    from fleetpulse.operators.trends import city_report, city_report_for_dates

    dates = spark.sql("select explode(array(date'2024-01-07', date'2024-01-10')) as report_date")
    want = city_report(golden).join(dates, "report_date", "left_semi")
    assert sorted(map(str, city_report_for_dates(golden, dates).collect())) == sorted(map(str, want.collect()))
