"""Properties: rounding matches Python and NumPy, results ignore partitioning, dedup is idempotent."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions.rounding import r1, round1
from fleetpulse.operators import cleaning, kpis
from fleetpulse.operators.model import ReportModel
from fleetpulse.sources.tables import read_facts, read_table

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
ties = st.integers(min_value=-20000, max_value=20000).map(lambda i: i / 20)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, ties), min_size=50, max_size=300))
def test_rounding_matches_python_and_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round1(F.col("x")).alias("py"), r1(F.col("x")).alias("np")).collect()
    for row in got:
        x = row["x"]
        assert row["py"] == round(x, 1) + 0.0
        assert row["np"] == float(np.round(np.float64(x) * 10) / 10) + 0.0
        assert not (row["py"] == 0 and math.copysign(1, row["py"]) < 0)


def test_results_ignore_partitioning(spark, odd_dir):
    facts = read_facts(spark, odd_dir)
    shuffled = facts.repartition(7, "mobile").sortWithinPartitions(F.rand(3))
    for build in (kpis.scope_kpi_changes, lambda f: ReportModel(f).city_report):
        assert sorted(build(facts).collect()) == sorted(build(shuffled).collect())


def test_clean_ignores_row_order_and_is_idempotent(spark, odd_dir):
    yt, tr = read_table(spark, odd_dir, "yard_tabs"), read_table(spark, odd_dir, "tab_rows")
    clean = cleaning.clean_rider_days(yt, tr)
    reordered = cleaning.clean_rider_days(yt, tr.repartition(5).sortWithinPartitions(F.rand(7)))
    assert sorted(clean.collect()) == sorted(reordered.collect())
    again = clean.groupBy("mobile", "ts").count().where("count > 1")
    assert again.count() == 0


def test_multi_date_run_equals_single_date_runs(spark, golden):
    import datetime as dt

    days = [dt.date(2024, 1, 9), dt.date(2024, 1, 10), dt.date(2024, 1, 11)]
    both = ReportModel(golden, report_dates=spark.createDataFrame([(d,) for d in days], "report_date date"))
    together = sorted(both.kpi_changes.collect())
    single = []
    for d in days:
        one = ReportModel(golden, report_dates=spark.createDataFrame([(d,)], "report_date date"))
        single += one.kpi_changes.collect()
    assert together == sorted(single)
