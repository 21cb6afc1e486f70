"""Tab routing by title and header repair, including random headers."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.sources import tabs
from tests import brute_force as bf

TITLE_CASES = {
    "Yard Ops BLR": "bangalore",
    "YARD OPS - chn\n": "chennai",
    "Hyd Yard Ops": "hyderabad",
    "Yard Ops HYD BLR": "bangalore",
    "Yard\xa0Ops BLR": None,
    "Yard Ops Pune": None,
    "Summary BLR": None,
    "  yard ops hyd  ": "hyderabad",
}


def test_routing_examples(spark):
    df = spark.createDataFrame([(i, 1, i, t, [], None) for i, t in enumerate(TITLE_CASES)],
                               "tab_id bigint, workbook_id bigint, tab_ord int, title string, header array<string>, exported_at timestamp")
    routed = {r["title"]: r["city"] for r in tabs.route_sources(df).collect()}
    assert routed == {t: c for t, c in TITLE_CASES.items() if c is not None}


def test_header_examples(spark):
    cases = [[" GMV ", "", "GMV", "GMV"], ["A", "A", "A_1"], ["DATE", " GMV ", "", "GMV", "GMV"], ["x"], []]
    df = spark.createDataFrame([(c,) for c in cases], "h array<string>")
    got = [r[0] for r in df.select(tabs.repaired_names(F.col("h"))).collect()]
    assert got == [
        ["GMV", "col_1", "GMV_1", "GMV_2"],
        ["A", "A_1", "A_1_1"],
        ["DATE", "GMV", "col_2", "GMV_1", "GMV_2"],
        ["x"],
        [],
    ]


cells = st.lists(st.sampled_from(["A", "a", "A_1", "a_1", "A_1_1", "B", " A ", "", " ", "\t", "GMV", "col_1", "A_2", None]), max_size=9)


@settings(max_examples=10, deadline=None)
@given(st.lists(cells, min_size=20, max_size=40))
def test_header_repair_matches_rule(spark, headers):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, h array<string>")
    got = {r["i"]: r["n"] for r in df.select("i", tabs.repaired_names(F.col("h")).alias("n")).collect()}
    for i, h in enumerate(headers):
        names = bf.repair(h)
        assert got[i] == names
        assert len({n.lower() for n in names}) == len(names)


def test_ingest_reference_sql(spark):
    import duckdb

    from fleetpulse.operators import cleaning
    from fleetpulse.sources.tables import read_table
    from tests.conftest import DATA_ROOT

    for name in ("sf0.001", "odd"):
        folder = f"{DATA_ROOT}/{name}"
        con = duckdb.connect()
        for table in ("yard_tabs", "tab_rows"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
        yt, tr = read_table(spark, folder, "yard_tabs"), read_table(spark, folder, "tab_rows")
        for df, sql in ((tabs.route_sources(yt), tabs.ROUTE_SOURCES_SQL), (cleaning.scan_tabs(yt, tr), cleaning.SCAN_TABS_SQL)):
            cur = con.execute(sql)
            assert [d[0] for d in cur.description] == df.columns
            assert sorted(cur.fetchall(), key=repr) == sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_rows_that_came_more_than_once_are_compared_whole(spark):
    rows = [(1, 1, ["a"]), (1, 1, ["a"]), (1, 2, ["a"]), (1, 3, ["b"]), (1, 3, ["c"]), (2, None, ["d"]), (2, None, ["d"]), (2, 1, None)]
    once = tabs.without_copies(spark.createDataFrame(rows, "tab_id bigint, row_ord bigint, cells array<string>"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted([rows[0], *rows[2:6], rows[7]], key=repr)
    plan = once._jdf.queryExecution().optimizedPlan().toString().splitlines()
    whole = [below for line, below in zip(plan, plan[1:]) if "Aggregate [" in line and "cells" in line]
    assert len(whole) == 1 and "Join LeftSemi" in whole[0]
