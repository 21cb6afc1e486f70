"""Data-quality views, slices and approximate counts against plain-Python versions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from fleetpulse.operators import kpis, quality, slices
from fleetpulse.sources.tables import FACT_COLUMNS, read_facts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def facts(request, spark):
    from tests.conftest import DATA_ROOT

    df = read_facts(spark, f"{DATA_ROOT}/{request.param}")
    return df, [r.asDict() for r in df.collect()]


def test_cross_city_riders(facts):
    df, rows = facts
    groups = defaultdict(list)
    for r in rows:
        groups[(r["day"], r["mobile"])].append(r)
    want = {
        k: (sorted({r["city"] for r in g}), len(g), sum((r["gmv"] or Decimal(0)) for r in g))
        for k, g in groups.items()
        if len({r["city"] for r in g}) >= 2
    }
    got = {(r["day"], r["mobile"]): (r["cities"], r["rows"], r["gmv"]) for r in quality.cross_city_riders(df).collect()}
    assert got == want


def test_mobile_variants(facts):
    df, rows = facts
    groups = defaultdict(list)
    for r in rows:
        groups[r["mobile"].strip()].append(r)
    want = {
        k: (sorted({r["mobile"] for r in g}), len(g), len({r["day"] for r in g}))
        for k, g in groups.items()
        if len({r["mobile"] for r in g}) >= 2
    }
    got = {r["mobile_trimmed"]: (r["variants"], r["rows"], r["days"]) for r in quality.mobile_variants(df).collect()}
    assert got == want


def test_city_day_gaps(facts):
    df, rows = facts
    lo, hi = min(r["day"] for r in rows), max(r["day"] for r in rows)
    present = {(r["city"], r["day"]) for r in rows}
    want = {}
    for city in {r["city"] for r in rows}:
        run = []
        d = lo
        while d <= hi + dt.timedelta(days=1):
            if d <= hi and (city, d) not in present:
                run.append(d)
            else:
                for x in run:
                    want[(city, x)] = len(run)
                run = []
            d += dt.timedelta(days=1)
    got = {(r["city"], r["day"]): r["gap_length"] for r in quality.city_day_gaps(df).collect()}
    assert got == want


def test_capped_completion_days(facts):
    df, rows = facts
    groups = defaultdict(list)
    for r in rows:
        groups[(r["day"], r["city"])].append(r)
    def z(v):
        return v if v is not None else Decimal(0)

    want = {}
    for k, g in groups.items():
        a, n = sum(z(r["accepted_pings"]) for r in g), sum(z(r["net_orders"]) for r in g)
        if n > a:
            over = {r["mobile"] for r in g if z(r["net_orders"]) > z(r["accepted_pings"])}
            want[k] = (a, n, len(over))
    got = {(r["day"], r["city"]): (r["accepted"], r["net_orders"], r["riders_over"]) for r in quality.capped_completion_days(df).collect()}
    assert got == want


def test_approx_counts_within_bounds(facts):
    df, _ = facts
    exact = {(r["day"], r["scope"]): r for r in kpis.scope_day_totals(df).collect()}
    for r in quality.approx_active_riders(df).collect():
        e = exact[(r["day"], r["scope"])]
        for est, true in ((r["total_riders_approx"], e["T"]), (r["active_riders_approx"], e["V"])):
            assert abs(est - true) <= max(0.05 * true, 2)
            assert (true == 0) == (est == 0)


def test_slices(facts):
    df, rows = facts
    day = sorted({r["day"] for r in rows})[len(rows) and 3]
    got = slices.day_slice(df, day.isoformat()).count()
    assert got == sum(1 for r in rows if r["ts"].date() == day)
    assert slices.scope_slice(df, "bangalore").count() == sum(1 for r in rows if r["city"] == "bangalore")
    assert slices.scope_slice(df, "all").count() == len(rows)
    lo, hi = min(r["day"] for r in rows), max(r["day"] for r in rows)
    window = slices.trailing_window(df)
    want = sum(min(7, (hi - r["day"]).days + 1) for r in rows)
    assert window.count() == want
    assert window.columns == ["report_date", *FACT_COLUMNS]
    assert window.where("day > report_date OR day < date_sub(report_date, 6)").count() == 0
    assert lo <= window.agg({"report_date": "min"}).first()[0]


def test_approximate_kpis_have_exact_sums(facts):
    df, _ = facts
    exact = {(r["day"], r["scope"], r["is_total"]): r for r in kpis.daily_scope_kpis(df).collect()}
    rows = quality.approx_daily_kpis(df).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[r["day"], r["scope"], r["is_total"]]
        assert all(r[c] == e[c] for c in ("earnings", "completion", "orders", "missed"))
        assert abs(r["active_riders"] - e["active_riders"]) <= max(1, 0.05 * e["active_riders"])
