"""Rider-level queries, anomalies and outcomes against plain-Python versions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import riders
from fleetpulse.operators.diagnosis import action_plan
from fleetpulse.operators.kpis import city_metrics, city_week_over_week, daily_scope_kpis, scope_week_over_week
from fleetpulse.operators.trends import trend_with_total
from fleetpulse.sources.tables import FACT_COLUMNS, read_facts
from tests.conftest import DATA_ROOT, FACT_SCHEMA

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def facts(request, spark):
    df = read_facts(spark, f"{DATA_ROOT}/{request.param}")
    return df, [r.asDict() for r in df.collect()]


def shift(when, mobile="r", hours=1.0, gmv=1, city="chennai", accepted=0, orders=0):
    values = {"ts": when, "day": when.date(), "city": city, "mobile": mobile, "gmv": Decimal(gmv), "login_hrs": Decimal(str(hours)), "accepted_pings": Decimal(accepted), "net_orders": Decimal(orders)}
    return tuple(values.get(name) for name in FACT_COLUMNS)


def scopes_of(row):
    return ("all", True), (row["city"], False)


def days_of(rows):
    days = [r["day"] for r in rows if r["day"]]
    return [min(days) + k * DAY for k in range((max(days) - min(days)).days + 1)]


def test_earnings_changes_are_those_of_the_riders(facts):
    df, rows = facts
    sums, active = defaultdict(Decimal), set()
    for r in rows:
        for scope in scopes_of(r):
            sums[scope, r["mobile"], r["day"]] += r["gmv"] or 0
            if (r["gmv"] or 0) > 0:
                active.add((scope, r["mobile"], r["day"]))
    want = defaultdict(lambda: [0, Decimal(0)])
    for date in days_of(rows):
        for scope, mobile in {key[:2] for key in sums if key[2] in (date, date - DAY)}:
            now, before = ((scope, mobile, day) in active for day in (date, date - DAY))
            group = {(True, True): "continued", (True, False): "started", (False, True): "stopped", (False, False): "idle"}[now, before]
            entry = want[date, *scope, group]
            entry[0] += 1
            entry[1] += sums.get((scope, mobile, date), 0) - sums.get((scope, mobile, date - DAY), 0)
    got = riders.earnings_change_sources(df).collect()
    assert {tuple(r)[:4]: list(tuple(r)[4:]) for r in got} == want and len(got) == len(want)


def test_missed_orders_are_listed_up_to_the_cut(facts):
    df, rows = facts
    missed = defaultdict(lambda: defaultdict(Decimal))
    for r in rows:
        missed[r["day"], r["city"]][r["mobile"]] += (r["accepted_pings"] or 0) - (r["net_orders"] or 0)
    want = set()
    for row in city_metrics(df).where("missed_orders > 0").collect():
        cut, total = max(row["missed_orders"] // 10, 1), 0
        for position, (mobile, n) in enumerate(sorted(missed[row["day"], row["city"]].items(), key=lambda x: (-x[1], x[0])), 1):
            if total >= cut:
                break
            want.add((row["day"], row["city"], position, mobile, n, cut))
            total += n
    assert {tuple(r) for r in riders.missed_order_riders(df).collect()} == want


def test_a_city_with_very_many_riders_is_listed_over_many_tasks(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [shift(day, f"r{k:05d}", accepted=1 + k % 3, orders=0) for k in range(3000)]
    got = riders.missed_order_riders(spark.createDataFrame(rows, FACT_SCHEMA).repartition(16)).orderBy("position").collect()
    # 6,000 missed orders: the cut of 600 takes 200 riders with three each.
    assert [(r.position, r.mobile, int(r.missed), r.orders_to_cut) for r in got] == [(k + 1, f"r{3 * k + 2:05d}", 3, 600) for k in range(200)]


def test_stop_risk_is_better_than_the_average(spark):
    rows = riders.rider_stop_risk(read_facts(spark, f"{DATA_ROOT}/sf0.01"))
    judged = rows.where("stopped is not null").collect()
    gone, stay = ([r.stop_risk for r in judged if r.stopped is flag] for flag in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in gone for b in stay)
    share = len(gone) / len(judged)
    assert len(gone) >= 100 and wins >= 0.6 * len(gone) * len(stay)
    assert sum((r.stop_risk - r.stopped) ** 2 for r in judged) / len(judged) < share * (1 - share)


def test_stop_risk_covers_active_riders_and_knows_nothing_later(facts):
    df, rows = facts
    last = max(r["day"] for r in rows)
    active = {(r["mobile"], r["day"]) for r in rows if (r["gmv"] or 0) > 0}
    want = {}
    for as_of in (last, last - 7 * DAY):
        for mobile in {m for m, day in active if as_of - 7 * DAY < day <= as_of}:
            want[as_of, mobile] = None if as_of == last else not any(m == mobile and as_of < day <= as_of + 7 * DAY for m, day in active)
    got = {(r.as_of, r.mobile): r for r in riders.rider_stop_risk(df).collect()}
    assert {key: r.stopped for key, r in got.items()} == want
    assert all(0 < r.stop_risk < 1 for r in got.values())
    # Facts after the earlier day only decide what came true.
    cut = df.where(F.col("day") <= F.lit(last - 7 * DAY)).unionByName(df.where(F.col("day") == F.lit(last)).limit(1))
    again = {(r.as_of, r.mobile): r.stop_risk for r in riders.rider_stop_risk(cut).collect()}
    assert all(abs(again[key] - r.stop_risk) < 1e-12 for key, r in got.items() if key[0] < last)


def test_stored_rider_records_answer_any_window(spark, facts, tmp_path):
    df, rows = facts
    days = days_of(rows)
    # Days arrive one part after the other, and one part twice.
    for part in (df.where(F.col("day") < F.lit(days[9])), df.where(F.col("day") >= F.lit(days[5]))):
        riders.add_rider_records(part, f"{tmp_path}/records")
    got = {tuple(r)[:4]: r.active_riders_approx for r in riders.window_active_riders(spark.read.parquet(f"{tmp_path}/records"), (7, 28)).select("report_date", "scope", "is_total", "window_days", "active_riders_approx").collect()}
    want = defaultdict(set)
    for r in rows:
        for n in (7, 28):
            for k in range(n):
                for scope in scopes_of(r):
                    if r["day"] + k * DAY <= days[-1]:
                        want[r["day"] + k * DAY, *scope, n] |= {r["mobile"]} if (r["gmv"] or 0) > 0 else set()
    want |= {(date, "all", True, n): set() for date in days for n in (7, 28) if (date, "all", True, n) not in want}
    assert set(got) == set(want)
    assert all(abs(got[key] - len(who)) <= max(2, 0.05 * len(who)) and (who or got[key] == 0) for key, who in want.items())


def test_shared_accounts(facts):
    df, rows = facts
    shifts = defaultdict(list)
    for r in rows:
        midnight = dt.datetime.combine(r["day"], dt.time())
        if (r["login_hrs"] or 0) > 0 and r["ts"] != midnight:
            end = min(r["ts"] + dt.timedelta(microseconds=int(r["login_hrs"] * 3_600_000_000)), midnight + DAY)
            shifts[r["day"], r["mobile"]].append((r["ts"], end))
    want = {}
    for key, own in shifts.items():
        people = {start: sum(a <= start < b for a, b in own) for start, _ in own}
        if max(people.values()) >= 2:
            most = max(people.values())
            want[key] = (len(own), most, min(t for t, n in people.items() if n == most))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in riders.shared_rider_accounts(df).collect()} == want


def test_shifts_that_only_touch_do_not_overlap(spark):
    start = dt.datetime(2024, 1, 1, 8)
    rows = [shift(start), shift(start + dt.timedelta(hours=1)), shift(start, "s", 20.0), shift(start + dt.timedelta(hours=15, seconds=1), "s", 9.0)]
    (got,) = riders.shared_rider_accounts(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert tuple(got) == (start.date(), "s", 2, 2, dt.datetime(2024, 1, 1, 23, 0, 1))


def test_city_week_over_week_is_the_city_part_of_all_scopes(facts):
    df, _ = facts
    got = city_week_over_week(df)
    want = scope_week_over_week(df).where("not is_total").drop("is_total")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.columns[-1] == "orders_change_abs" and "earnings_last_week" in got.columns


def test_city_days_without_phone_numbers_have_no_active_share(spark):
    rows = spark.createDataFrame([shift(dt.datetime(2024, 1, 1), None)], FACT_SCHEMA)
    assert [r.active_pct for r in city_metrics(rows).collect()] == [0]
    assert {r.active_pct for r in daily_scope_kpis(rows).collect()} == {0}
