"""Cleaning operators against the plain-Python statement of the ingest rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import cleaning
from fleetpulse.sources import tabs
from fleetpulse.sources.tables import MEASURES, read_table
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def export(request, spark):
    from tests.conftest import DATA_ROOT

    folder = f"{DATA_ROOT}/{request.param}"
    yt, tr = read_table(spark, folder, "yard_tabs"), read_table(spark, folder, "tab_rows")
    return yt, tr, bf.load(folder)


def test_routing(export):
    yt, _, (t_rows, _) = export
    got = {r["tab_id"]: (r["name"], r["city"]) for r in tabs.route_sources(yt).collect()}
    want = {t["tab_id"]: bf.route(t["title"]) for t in t_rows if bf.route(t["title"])[1] is not None}
    assert got == want


def test_header_repair(export):
    yt, _, (t_rows, _) = export
    got = {}
    for r in tabs.repair_headers(yt).collect():
        got.setdefault(r["tab_id"], []).append((r["position"], r["raw"], r["name"]))
    want = {
        t["tab_id"]: [(i, raw, name) for i, (raw, name) in enumerate(zip(t["header"], bf.repair(t["header"])))]
        for t in t_rows
        if t["header"]
    }
    assert {k: sorted(v) for k, v in got.items()} == want


def test_clean_rider_days(export):
    yt, tr, (t_rows, r_rows) = export
    want = {
        (r["mobile"], r["ts"]): (r["city"], r["ts"].date(), *[r[m] for m in MEASURES])
        for r in bf.clean(t_rows, r_rows).values()
    }
    got = {
        (r["mobile"], r["ts"]): (r["city"], r["day"], *[r[m] for m in MEASURES])
        for r in cleaning.clean_rider_days(yt, tr).collect()
    }
    assert got == want


def test_parse_and_coerce(export):
    yt, tr, (t_rows, r_rows) = export
    use = bf.usable(t_rows, r_rows)
    parsed = {(r["tab_id"], r["row_ord"]): r["ts"] for r in cleaning.parse_dates(yt, tr).collect()}
    assert parsed == {(r["tab_id"], r["row_ord"]): r["ts"] for r in use if r["ts"] is not None}
    coerced = {(r["tab_id"], r["row_ord"]): tuple(r[m] for m in MEASURES) for r in cleaning.coerce_measures(yt, tr).collect()}
    assert coerced == {(r["tab_id"], r["row_ord"]): tuple(r[m] for m in MEASURES) for r in use}


def test_dedup_copies(export):
    yt, tr, (t_rows, r_rows) = export
    counts = {}
    for r in bf.usable(t_rows, r_rows):
        if r["ts"] is not None:
            counts[(r["mobile"], r["ts"])] = counts.get((r["mobile"], r["ts"]), 0) + 1
    winners = bf.clean(t_rows, r_rows)
    got = {(r["mobile"], r["ts"]): (r["tab_id"], r["row_ord"], r["copies"]) for r in cleaning.dedup_rider_day(yt, tr).collect()}
    assert got == {k: (w["tab_id"], w["row_ord"], counts[k]) for k, w in winners.items()}


def test_quarantine_partitions_rows(export):
    yt, tr, (t_rows, r_rows) = export
    got = {(r["tab_id"], r["row_ord"]): r["reason"] for r in cleaning.quarantine_bad_rows(yt, tr).collect()}
    assert got == bf.quarantine(t_rows, r_rows)
    n_distinct = tr.select("tab_id", "row_ord").distinct().count()
    assert len(got) + cleaning.clean_rider_days(yt, tr).count() == n_distinct


def test_duplicate_conflicts(export):
    yt, tr, (t_rows, r_rows) = export
    groups = {}
    for r in bf.usable(t_rows, r_rows):
        if r["ts"] is not None:
            groups.setdefault((r["mobile"], r["ts"]), []).append(r)
    want = {}
    for k, g in groups.items():
        if len(g) >= 2:
            first = min(g, key=lambda r: r["order"])
            conflict = any(len({r[m] for r in g}) > 1 for m in MEASURES)
            want[k] = (first["tab_id"], first["row_ord"], len(g), tuple(sorted({r["city"] for r in g})), conflict)
    got = {
        (r["mobile"], r["ts"]): (r["kept_tab_id"], r["kept_row_ord"], r["copies"], tuple(r["cities"]), r["conflicting"])
        for r in cleaning.duplicate_conflicts(yt, tr).collect()
    }
    assert got == want


def test_duplicate_conflicts_holds_only_short_columns_to_find_copies(spark):
    header = ["DATE", "Mobile", "GMV", "Net Orders"]
    yt = spark.createDataFrame(
        [(1, 7, 1, "Yard Ops HYD", header), (2, 7, 0, "Yard Ops BLR", header)],
        "tab_id bigint, workbook_id bigint, tab_ord int, title string, header array<string>",
    )
    cells = [
        (1, 1, ["2025-03-01", "a", "10", "3"]),
        (1, 1, ["2025-03-01", "a", "10", "3"]),  # exported twice
        (2, 5, ["3/1/2025", "a", "10.0", "3"]),  # the same numbers, written otherwise
        (1, 2, ["2025-03-01", "b", "10", "3"]),
        (1, 3, ["2025-03-01", "b", "100", "3"]),
        (1, 4, ["2025-03-01", "c", "1", "0"]),
        (1, 4, ["2025-03-01", "c", "1", "0"]),
        (1, 5, ["soon", "d", "1", "0"]),
        (1, 6, ["soon", "d", "2", "0"]),
    ]
    found = cleaning.duplicate_conflicts(yt, spark.createDataFrame(cells, "tab_id bigint, row_ord bigint, cells array<string>").withColumn("synced_at", F.lit(None)))
    got = {r["mobile"]: (r["kept_tab_id"], r["kept_row_ord"], r["copies"], r["cities"], r["conflicting"]) for r in found.collect()}
    assert got == {"a": (2, 5, 2, ["bangalore", "hyderabad"], False), "b": (1, 2, 2, ["hyderabad"], True)}
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    keys = [line.split("Aggregate [")[1].split("]")[0] for line in plan if "Aggregate [" in line]
    held = [{name.split("#")[0] for name in k.split(", ")} for k in keys if "row_ord" in k]
    assert held == [{"tab_id", "row_ord", "mobile", "ts", "values"}]


def test_load_audit_and_validation(export):
    yt, tr, (t_rows, r_rows) = export
    cat = bf.catalog(t_rows)
    use = bf.usable(t_rows, r_rows)
    winners = bf.clean(t_rows, r_rows).values()
    audit = {r["tab_id"]: (r["rows_loaded"], r["rows_clean"]) for r in cleaning.load_audit(yt, tr).collect()}
    want = {
        tid: (sum(1 for r in use if r["tab_id"] == tid and r["ts"] is not None), sum(1 for w in winners if w["tab_id"] == tid))
        for tid, t in cat.items()
        if t["loadable"]
    }
    want[None] = (sum(v[0] for v in want.values()), sum(v[1] for v in want.values()))
    assert audit == want
    checks = {r["tab_id"]: r for r in cleaning.validate_tab_headers(yt, tr).collect()}
    for tid, t in cat.items():
        row = checks[tid]
        assert row["names"] == t["names"] and row["city"] == t["city"]
        expected = "skipped" if t["city"] is None or not t["names"] else ("ok" if t["loadable"] else "rejected")
        assert row["status"] == expected


def test_project_columns_and_union(export):
    yt, tr, (t_rows, r_rows) = export
    use = {(r["tab_id"], r["row_ord"]): r for r in bf.usable(t_rows, r_rows)}
    proj = cleaning.project_columns(yt, tr).collect()
    assert len(proj) == len(use)
    for r in proj[:500]:
        assert r["date_text"] == use[(r["tab_id"], r["row_ord"])]["date_text"]
        assert r["mobile"] == use[(r["tab_id"], r["row_ord"])]["mobile"]
    names = {tab: t["names"] for tab, t in bf.catalog(t_rows).items()}
    union = {(r["tab_id"], r["row_ord"]): r["fields"] for r in cleaning.union_tabs(yt, tr).collect()}
    assert union == {key: {name: bf.cell(r, names[key[0]], name) or "" for name in names[key[0]]} for key, r in use.items()}


def test_cell_rules_from_examples(spark):
    from fleetpulse.functions.parsing import coerce_number, parse_date

    cells = ["12", " 12 ", "1e3", "+5", ".5", "5.", "-50", "", "1,200", "₹50", "50%", "#N/A", "08:30", "nan", "12d", "1_000", "inf", None]
    want = [12, 12, 1000, 5, Decimal("0.5"), 5, -50] + [0] * 11
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string").select(coerce_number(F.col("c"))).collect()]
    assert got == [Decimal(w) for w in want]
    dates = ["2024-01-05", "1/5/2024", "2024-01-05 10:00:00", "", "Total", "2024-02-30", "05/03/2025", "13/02/2025", "2024-01-05 24:00:00"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in dates], "c string").select(parse_date(F.col("c"))).collect()]
    assert [g.date().isoformat() if g else None for g in got] == [
        "2024-01-05", "2024-01-05", "2024-01-05", None, None, None, "2025-05-03", None, None
    ]


def test_load_audit_without_a_loadable_tab_has_a_zero_total(spark, sample_dir):
    tabs, rows = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    (total,) = cleaning.load_audit(tabs.limit(0), rows).collect()
    assert (total.tab_id, total.is_total, total.rows_loaded, total.rows_clean) == (None, True, 0, 0)


def test_arrival_delays_do_not_depend_on_the_time_zone(spark, sample_dir):
    tabs, rows = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    expected = sorted(map(tuple, cleaning.arrival_delay_profile(tabs, rows).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, cleaning.arrival_delay_profile(tabs, rows).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_header_layouts_count_tabs_and_rows(spark):
    # Made-up tabs: two share a layout, one of them is not routed to a city.
    tabs = spark.createDataFrame(
        [(1, 1, 1, "yard ops blr", [" DATE", "Mobile"]), (2, 1, 2, "notes", ["DATE", "Mobile "]), (3, 1, 3, "yard ops hyd", ["DATE", ""])],
        "tab_id bigint, workbook_id bigint, tab_ord int, title string, header array<string>",
    )
    rows = spark.createDataFrame(
        [(1, 1, ["a"], None), (1, 1, ["a"], None), (1, 2, ["b"], None), (2, 1, ["c"], None)],
        "tab_id bigint, row_ord bigint, cells array<string>, synced_at timestamp_ntz",
    )
    got = {tuple(r["layout"]): (r["tabs"], r["routed_tabs"], r["rows"], r["has_required"]) for r in cleaning.header_layouts(tabs, rows).collect()}
    assert got == {("DATE", "Mobile"): (2, 1, 3, False), ("DATE", "col_1"): (1, 1, 0, False)}


def test_unreadable_measures(export):
    yt, tr, (t_rows, r_rows) = export
    names_of, want = {t["tab_id"]: bf.repair(t["header"]) for t in t_rows}, {}
    for t in t_rows:
        names = names_of[t["tab_id"]]
        if bf.route(t["title"])[1] is None or not {"DATE", "Mobile"} <= set(names):
            continue
        rows = bf.distinct_rows([r for r in r_rows if r["tab_id"] == t["tab_id"]])
        for measure, field in bf.MEASURES.items():
            if field in names:
                cells = {r["row_ord"]: (bf.cell(r, names, field) or "").strip() for r in rows}
                bad = [k for k, text in cells.items() if text and not readable(text)]
                want[t["tab_id"], measure] = (t["title"], sum(map(bool, cells.values())), len(bad), min(bad, default=None))
    got = {(r["tab_id"], r["measure"]): (r["title"], r["filled"], r["unreadable"], r["first_row_ord"]) for r in cleaning.unreadable_measures(yt, tr).collect()}
    assert got == want


def readable(text):
    return bool(bf.NUM.match(text)) and abs(Decimal(text)) < 10**12


def test_written_zeros_are_readable_and_copies_count_once(spark):
    tabs_df = spark.createDataFrame([(1, 1, "w", "yard ops blr", 0, ["DATE", "Mobile", "GMV", "GMV", "LoginHrs"])], "tab_id long, workbook_id long, workbook string, title string, tab_ord int, header array<string>")
    cells = ["0", "0.0", "-", "nan", "1,200", " ", "", "1e30", "7", "#N/A"]
    rows = [(1, k, ["TBD", "r", text, "?"]) for k, text in enumerate(cells)]
    got = cleaning.unreadable_measures(tabs_df, spark.createDataFrame([*rows, *rows], "tab_id long, row_ord long, cells array<string>").withColumn("synced_at", F.lit(None).cast("timestamp_ntz")))
    assert {(r.measure, r.filled, r.unreadable, r.first_row_ord) for r in got.collect()} == {("gmv", 8, 5, 2), ("login_hrs", 0, 0, None)}
