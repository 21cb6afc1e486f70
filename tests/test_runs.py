"""Report-run log: date resolution, history, staleness and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import cleaning, runs
from fleetpulse.operators.cleaning import clean_rider_days, parsed_rows
from fleetpulse.operators.kpis import kpi_changes
from fleetpulse.operators.model import ReportModel
from fleetpulse.plans import jobs
from fleetpulse.sources.tables import read_table
from tests.conftest import DATA_ROOT

RUNS_SCHEMA = "run_id bigint, requested_at timestamp_ntz, mode string, cli_date string, manual_date string"


def made_up_runs(spark):
    # Invented run log rows covering every resolution branch.
    t = dt.datetime(2025, 3, 10, 7, 0, 0)
    rows = [
        (1, t, "auto", None, "2025-01-01"),
        (2, t, "manual", None, "2025-02-03"),
        (3, t, "Manual", None, "2025-02-03"),
        (4, t, "auto", "2025-3-5", "2025-01-01"),
        (5, t, "auto", "05-03-2025", "2025-01-01"),
        (6, t, "auto", " 2025-03-05", "2025-01-01"),
        (7, t, "auto", "yesterday", "2025-01-01"),
        (8, t, "auto", "", "2025-01-01"),
        (9, t, "manual", "2025-02-30", "2025-02-03"),
        (10, dt.datetime(2025, 3, 11, 9, 0, 0), "auto", None, "2025-01-01"),
    ]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def test_resolution(spark):
    got = {r["run_id"]: (r["source"], r["report_date"], r["window_start"], r["status"]) for r in runs.resolve_report_dates(made_up_runs(spark)).collect()}
    d = dt.date
    assert got[1] == ("auto", d(2025, 3, 9), d(2025, 3, 3), "ok")
    assert got[2] == ("manual", d(2025, 2, 3), d(2025, 1, 28), "ok")
    assert got[3] == ("auto", d(2025, 3, 9), d(2025, 3, 3), "ok")
    assert got[4] == ("cli", d(2025, 3, 5), d(2025, 2, 27), "ok")
    for rid in (5, 6, 7, 8, 9):
        assert got[rid][0] == "cli" and got[rid][1] is None and got[rid][3] == "invalid_date"


def test_history(spark):
    hist = {r["report_date"]: r for r in runs.report_run_history(made_up_runs(spark)).collect()}
    row = hist[dt.date(2025, 3, 9)]
    assert row["runs"] == 2 and row["current_run_id"] == 3 and row["sources"] == ["auto"]
    assert hist[dt.date(2025, 3, 10)]["current_run_id"] == 10


def test_stale_runs_brute_force(spark, sample_dir):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    log = read_table(spark, sample_dir, "report_runs")
    parsed = cleaning.parsed_rows(yt, tr).select("day", "synced_at").collect()
    resolved = runs.resolved_runs(log).collect()
    got = {r["run_id"]: (r["rows_in_window"], r["rows_late"]) for r in runs.stale_report_runs(log, cleaning.parsed_rows(yt, tr)).collect()}
    for run in resolved:
        inside = [p for p in parsed if run["window_start"] <= p["day"] <= run["window_end"]]
        late = [p for p in inside if p["synced_at"] > run["requested_at"]]
        assert got[run["run_id"]] == (len(inside), len(late))


def test_replay_equals_batch_clean_on_arrived_rows(spark, sample_dir):
    yt, tr = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    log = read_table(spark, sample_dir, "report_runs")
    replay = {r["run_id"]: r for r in runs.replay_report_runs(log, cleaning.parsed_rows(yt, tr)).collect()}
    resolved = runs.resolved_runs(log).orderBy("run_id").collect()
    picked = [r for r in resolved if r["report_date"] is not None][:: max(1, len(resolved) // 4)][:4]
    for run in picked:
        arrived = tr.where(F.col("synced_at") <= F.lit(run["requested_at"]))
        facts = cleaning.clean_rider_days(yt, arrived)
        dates = spark.createDataFrame([(run["report_date"],)], "report_date date")
        want = ReportModel(facts, report_dates=dates).kpi_changes.first().asDict()
        got = replay[run["run_id"]].asDict()
        got.pop("run_id")
        assert got == want


def test_runs_match_reference_sql(spark, sample_dir, odd_dir):
    import duckdb

    for folder in (sample_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW report_runs AS SELECT * FROM '{folder}/report_runs.parquet'")
        log = read_table(spark, folder, "report_runs")
        for df, sql in (
            (runs.resolve_report_dates(log), runs.RESOLVE_REPORT_DATES_SQL),
            (runs.report_run_history(log), runs.REPORT_RUN_HISTORY_SQL),
        ):
            cur = con.execute(sql)
            assert [d[0] for d in cur.description] == df.columns
            want = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in cur.fetchall()), key=repr)
            got = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)
            assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_corrections_are_the_differences_from_the_complete_figures(spark, name):
    folder = f"{DATA_ROOT}/{name}"
    log, tabs, rows = (read_table(spark, folder, table) for table in ("report_runs", "yard_tabs", "tab_rows"))
    parsed = parsed_rows(tabs, rows, distinct=False)
    current = {r.report_date: r.current_run_id for r in runs.report_run_history(log).collect()}
    complete = {r.report_date: r.asDict() for r in kpi_changes(clean_rider_days(tabs, rows)).collect()}
    want = set()
    for r in runs.replay_report_runs(log, parsed).collect():
        if current[r.report_date] == r.run_id and r.report_date in complete:
            for metric, value in complete[r.report_date].items():
                if metric != "report_date" and not metric.endswith("_yday") and value != r[metric]:
                    want.add((r.report_date, r.run_id, metric, float(r[metric]), float(value)))
    got = {tuple(r) for r in runs.report_corrections(log, parsed).collect()}
    assert {row for row in got if row[0] in complete} == want
    if name == "sf0.001":
        assert want


def test_nothing_to_correct_once_every_row_has_arrived(spark, sample_dir):
    log = read_table(spark, sample_dir, "report_runs").withColumn("requested_at", F.col("requested_at") + F.expr("interval 10 years")).withColumn("mode", F.lit("manual")).withColumn("cli_date", F.lit("2025-03-03"))
    parsed = parsed_rows(read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows"), distinct=False)
    assert runs.report_corrections(log, parsed).count() == 0


def test_final_earnings_are_estimated_from_what_had_arrived(spark):
    # Made-up days: each earns 100 in the first night and 50 more two days later.
    start, rows = dt.datetime(2025, 3, 1), []
    for k in range(10):
        day = start + dt.timedelta(days=k)
        for mobile, gmv, hours in (("a", "100", 26), ("b", "50", 74)):
            rows += [(1, 0, 2 * k + len(rows), 1, mobile, day, day.date(), day + dt.timedelta(hours=hours), gmv, "1", "1")] * 2
    schema = "workbook_id long, tab_ord int, row_ord long, tab_id long, mobile string, ts timestamp_ntz, day date, synced_at timestamp_ntz, gmv string, accepted_pings string, net_orders string"
    rows = spark.createDataFrame(rows, schema)
    log = spark.createDataFrame([(k, start + dt.timedelta(days=k, hours=7), "auto", None, "") for k in (1, 2, 9)], RUNS_SCHEMA)
    daily = spark.createDataFrame([((start + dt.timedelta(days=k)).date(), 150) for k in range(9)], "day date, earnings long")

    def estimates(seen):
        return {r.run_id: tuple(r)[2:] for r in runs.final_earnings_estimate(log, seen, daily).collect()}

    got = estimates(rows)
    assert got[1] == (100, 100.0, 150)  # nothing to learn from yet
    # At the last run, 8 earlier days had 100 each in time; the first 7 of them have had their 50 since.
    assert got[9] == (100, pytest.approx(100 * (800 + 350) / 800), 150)
    known = estimates(rows.where(F.col("synced_at") <= F.lit(start + dt.timedelta(days=9, hours=7))))
    assert known == got


def test_final_earnings_estimates_halve_the_error(spark):
    base = f"{DATA_ROOT}/sf0.01"
    rows = [r for r in jobs.final_earnings_estimate(spark, base).collect() if r.reported_earnings > 0]
    assert sum(r.reported_earnings != r.final_earnings for r in rows) >= 20
    error = sum(abs(r.estimated_earnings - r.final_earnings) for r in rows)
    assert 2 * error <= sum(abs(r.reported_earnings - r.final_earnings) for r in rows)


def test_corrections_shuffle_a_row_once_for_all_runs(spark, sample_dir):
    log, tabs, rows = (read_table(spark, sample_dir, table) for table in ("report_runs", "yard_tabs", "tab_rows"))
    found = runs.report_corrections(log, parsed_rows(tabs, rows, distinct=False))
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = [part.split(")")[0] for part in plan.split("hashpartitioning(")[1:]]
    assert any("mobile" in key for key in keys)
    assert not any("mobile" in key and "run_id" in key for key in keys)


def test_figures_of_both_days_come_from_one_pass_over_the_rows(spark, sample_dir):
    log, tabs, rows = (read_table(spark, sample_dir, table) for table in ("report_runs", "yard_tabs", "tab_rows"))
    parsed = parsed_rows(tabs, rows, distinct=False)
    for found in (runs.report_corrections(log, parsed), runs.replay_report_runs(log, parsed)):
        assert found._jdf.queryExecution().executedPlan().toString().count("tab_rows.parquet") == 1


def test_a_run_is_compared_with_a_day_before_it_without_rows(spark):
    # Made-up rows of two riders on one day, one of them without a phone number; the day before has none.
    day = dt.datetime(2025, 3, 9)
    rows = [(1, 0, k, 1, mobile, day, day.date(), day + dt.timedelta(hours=hours), "10", "4", "2") for k, (mobile, hours) in enumerate([("a", 26), (None, 26), ("b", 90)])]
    schema = "workbook_id long, tab_ord int, row_ord long, tab_id long, mobile string, ts timestamp_ntz, day date, synced_at timestamp_ntz, gmv string, accepted_pings string, net_orders string"
    rows = spark.createDataFrame(rows, schema)
    log = spark.createDataFrame([(1, day + dt.timedelta(days=1, hours=7), "auto", None, "")], RUNS_SCHEMA)
    replayed = runs.replay_report_runs(log, rows).first()
    assert (replayed.earnings, replayed.orders, replayed.active_riders) == (20, 8, 1)
    assert (replayed.earnings_yday, replayed.earnings_change, replayed.orders_change_abs) == (0, 0.0, 8)
    got = {r.metric: (r.published, r.corrected) for r in runs.report_corrections(log, rows).collect()}
    assert got["earnings"] == (20.0, 30.0) and got["active_riders"] == (1.0, 2.0) and got["orders_change_abs"] == (8.0, 12.0)
