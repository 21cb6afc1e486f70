"""The streaming fold is order-independent and idempotent, batch by batch."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetpulse.operators.cleaning import clean_rider_days, quarantine_bad_rows
from fleetpulse.operators.kpis import daily_scope_kpis
from fleetpulse.operators.model import ReportModel
from fleetpulse.sources.tables import read_table
from fleetpulse.storage import scratch_path
from fleetpulse.streaming.clean_stream import BatchWriter, StreamPaths, read_stream_city_report, read_stream_facts, read_stream_kpis, read_stream_quarantine


def test_batches_out_of_order_and_replayed(spark, odd_dir):
    yt, tr = read_table(spark, odd_dir, "yard_tabs"), read_table(spark, odd_dir, "tab_rows")
    cut1, cut2 = (
        r[0] for r in tr.select(F.percentile_approx("synced_at", [0.4, 0.8]).alias("q")).select(F.explode("q")).collect()
    )
    early = tr.where(F.col("synced_at") < F.lit(cut1))
    middle = tr.where((F.col("synced_at") >= F.lit(cut1)) & (F.col("synced_at") < F.lit(cut2)))
    late = tr.where(F.col("synced_at") >= F.lit(cut2))
    paths = StreamPaths(scratch_path(spark, "t_batches"))
    fold = BatchWriter(yt, paths, kpis=True)
    # Late rows first, then the rest; the middle batch is delivered twice (a replay after a failure).
    for batch_id, batch in enumerate([late, middle, early, middle]):
        fold(batch, batch_id)
    facts = clean_rider_days(yt, tr)
    assert sorted(read_stream_facts(spark, paths).collect()) == sorted(facts.collect())
    assert sorted(read_stream_kpis(spark, paths).collect()) == sorted(daily_scope_kpis(facts).collect())
    assert sorted(read_stream_quarantine(spark, paths).collect()) == sorted(quarantine_bad_rows(yt, tr).collect())


def test_batch_stopped_midway_runs_again(spark, odd_dir, monkeypatch):
    yt, tr = read_table(spark, odd_dir, "yard_tabs"), read_table(spark, odd_dir, "tab_rows")
    paths = StreamPaths(scratch_path(spark, "t_stopped"))
    write = BatchWriter(yt, paths, kpis=True)
    write(tr.where("row_ord % 2 = 0"), 0)

    def stop(*_):
        raise RuntimeError("stopped")

    # The rows are stored, the tables made from them are not.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(BatchWriter, "_write_tables", stop)
        write(tr.where("row_ord % 2 = 1"), 1)
    BatchWriter(yt, paths, kpis=True)(tr.where("row_ord % 2 = 1"), 1)
    facts = clean_rider_days(yt, tr)
    assert sorted(read_stream_facts(spark, paths).collect()) == sorted(facts.collect())
    assert sorted(read_stream_kpis(spark, paths).collect()) == sorted(daily_scope_kpis(facts).collect())


def test_facts_of_some_days_and_one_list_of_touched_days(spark, sample_dir, monkeypatch):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    paths = StreamPaths(scratch_path(spark, "t_days"))
    touched = []
    monkeypatch.setattr(BatchWriter, "_write_tables", lambda self, session, days: touched.append(days))
    BatchWriter(yt, paths, kpis=True)(tr, 0)
    # The days are stored, so that their uses do not parse the batch again.
    assert [name for name in touched[0].inputFiles() if "tab_rows" in name] == []
    facts = clean_rider_days(yt, tr)
    assert sorted(touched[0].collect()) == sorted(facts.select("day").distinct().collect())
    some = touched[0].orderBy("day").limit(3)
    assert sorted(read_stream_facts(spark, paths, some).collect()) == sorted(facts.join(some, "day", "left_semi").select(facts.columns).collect())


def test_tables_are_kept_current_without_parsing_a_batch_again(spark, sample_dir, monkeypatch):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    paths, read = StreamPaths(scratch_path(spark, "t_passes")), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (read.append(any("tab_rows" in name for name in self._df.inputFiles())), write(self, path))[1])
    BatchWriter(yt, paths, kpis=True)(tr, 0)
    assert read.count(True) == 2  # for the facts and for the quarantine
    assert not [name for name in read_stream_kpis(spark, paths).inputFiles() if "/facts/" in name]


def test_only_the_folders_of_the_wanted_days_are_read(spark, sample_dir):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    paths = StreamPaths(scratch_path(spark, "t_folders"))
    BatchWriter(yt, paths)(tr, 0)
    few = spark.createDataFrame(read_stream_facts(spark, paths).select("day").distinct().orderBy("day").limit(2).collect(), "day date")
    opened = {name.split("/day=")[1].split("/")[0] for name in read_stream_facts(spark, paths, few).inputFiles()}
    assert opened == {str(row.day) for row in few.collect()}
    assert read_stream_facts(spark, paths, few.where("false")).count() == 0


def test_a_batch_without_a_single_fact_changes_no_table(spark, odd_dir):
    yt, tr = read_table(spark, odd_dir, "yard_tabs"), read_table(spark, odd_dir, "tab_rows")
    paths = StreamPaths(scratch_path(spark, "t_no_facts"))
    write = BatchWriter(yt, paths, kpis=True, city_report=True)
    write(tr.where("false"), 0)
    write(tr.withColumn("cells", F.transform("cells", lambda _: F.lit("?"))), 1)
    assert read_stream_kpis(spark, paths).count() == read_stream_city_report(spark, paths).count() == 0
    assert read_stream_quarantine(spark, paths).count() > 0


def test_the_city_report_is_read_without_the_facts(spark, sample_dir):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    paths = StreamPaths(scratch_path(spark, "t_city"))
    BatchWriter(yt, paths, city_report=True)(tr, 0)
    report = read_stream_city_report(spark, paths)
    assert not [name for name in report.inputFiles() if "/facts/" in name]
    assert sorted(report.collect()) == sorted(ReportModel(clean_rider_days(yt, tr)).city_report.collect())


def test_a_day_in_the_year_0_does_not_stop_the_stream(spark, sample_dir):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    paths = StreamPaths(scratch_path(spark, "t_year_0"))
    # Made-up typing error: every date gets the year 0.
    typed = F.transform("cells", lambda c: F.when(c.rlike(r"^\d{4}-\d\d-\d\d"), F.lit("0000-02-03")).otherwise(c))
    BatchWriter(yt, paths, kpis=True, city_report=True)(tr.withColumn("cells", typed), 0)
    assert read_stream_kpis(spark, paths).where("year(day) = 0 and is_total and orders > 0").count() == 1
    assert read_stream_city_report(spark, paths).where("year(report_date) = 0").count() > 0


def test_a_stream_without_batches_is_empty(spark):
    paths = StreamPaths(scratch_path(spark, "t_none"))
    assert read_stream_facts(spark, paths).count() == read_stream_kpis(spark, paths).count() == read_stream_city_report(spark, paths).count() == 0


def test_each_date_is_read_once_for_the_facts(spark, sample_dir, monkeypatch):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    paths, plans = StreamPaths(scratch_path(spark, "t_once")), {}
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", lambda self, path: plans.update({path: self._df._jdf.queryExecution().optimizedPlan().toString()}))
        BatchWriter(yt, paths)(tr, 0)
    assert plans[paths.facts].count("regexp_extract_all") == 1
