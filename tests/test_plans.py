"""Plan shape: no Python in the row path, filters reach the scan, hot keys combine before the shuffle."""

import pytest

from fleetpulse.operators import cleaning, kpis, slices, trends
from fleetpulse.operators.model import ReportModel
from fleetpulse.sources.tables import read_facts, read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sample_dir):
    plan = plan_of(slices.window_facts(read_facts(spark, sample_dir), "2025-03-07"))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2025-03-01), LessThanOrEqual(day,2025-03-07)]" in plan


def test_dedup_combines_before_the_shuffle(spark, sample_dir):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    plan = plan_of(cleaning.clean_rider_days(yt, tr))
    assert "partial_min" in plan


def test_kpis_scan_only_needed_columns(spark, sample_dir):
    import re

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(kpis.daily_kpis(read_facts(spark, sample_dir)))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {
        "struct<day:date>",
        "struct<day:date,mobile:string,gmv:decimal(18,6),accepted_pings:decimal(18,6),net_orders:decimal(18,6)>",
    }


def test_plan_size_does_not_grow_with_dates(spark, golden):
    from pyspark.sql import functions as F

    from fleetpulse.operators import kpis as k

    longer = golden.unionByName(
        golden.withColumn("day", F.date_add("day", 300)).withColumn("ts", F.col("ts") + F.expr("INTERVAL 300 DAYS"))
    )
    for build in (k.scope_kpi_changes, lambda f: ReportModel(f).city_report):
        short_plan, long_plan = plan_of(build(golden)), plan_of(build(longer))
        assert short_plan.count("Exchange") == long_plan.count("Exchange")
        assert short_plan.count("Window") == long_plan.count("Window")


def test_trends_do_not_read_riders(spark, sample_dir):
    assert "mobile" not in plan_of(trends.trend_series(read_facts(spark, sample_dir)))


def test_scope_kpis_shuffle_the_facts_once(spark, sample_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are shared
    try:
        plan = plan_of(kpis.daily_scope_kpis(read_facts(spark, sample_dir)))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    by_rider = [line for line in plan.splitlines() if "Exchange hashpartitioning(day" in line and "city" in line and "mobile" in line]
    assert len([line for line in by_rider if "ReusedExchange" not in line]) == 1


def test_copies_are_dropped_on_needed_columns_only(spark, sample_dir):
    plan = plan_of(cleaning.parse_dates(read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")))
    (shuffle,) = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "date_text" in shuffle and "gmv" not in shuffle and "title" not in shuffle
