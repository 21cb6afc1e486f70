"""Golden KPI, change and trend values on a hand-checkable fact table."""

import datetime as dt

from fleetpulse.operators import kpis
from fleetpulse.operators.model import ReportModel

D = dt.date(2024, 1, 10)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}


def test_fleet_kpis_and_changes(golden):
    rows = by_key(kpis.kpi_changes(golden), "report_date")
    r = rows[D]
    assert (r["earnings"], r["avg_earnings"], r["completion"], r["orders"]) == (3404, 1135, 90.2, 41)
    assert (r["avg_orders"], r["missed"], r["active_pct"], r["active_riders"]) == (12, 4, 60, 3)
    assert (r["earnings_yday"], r["avg_earnings_yday"], r["completion_yday"], r["orders_yday"]) == (3700, 925, 91.4, 35)
    assert (r["avg_orders_yday"], r["missed_yday"], r["active_pct_yday"]) == (8, 3, 100)
    assert (r["earnings_change"], r["avg_earnings_change"], r["completion_change"]) == (-8.0, 22.7, -1.3)
    assert (r["orders_change"], r["avg_orders_change"], r["missed_change"], r["active_pct_change"]) == (
        17.1,
        50.0,
        33.3,
        -40.0,
    )
    assert r["orders_change_abs"] == 6


def test_missing_previous_day_reads_as_zero(golden):
    rows = by_key(kpis.kpi_changes(golden), "report_date")
    r = rows[dt.date(2024, 1, 9)]
    assert all(r[f"{k}_change"] == 0.0 for k in kpis.CHANGED_KPIS)
    assert r["orders_change_abs"] == r["orders"] == 35
    # Every calendar day of the span has a row, with zeros on empty days.
    assert len(rows) == 8
    assert rows[dt.date(2024, 1, 8)]["earnings"] == 0


def test_city_changes_use_fleet_formulas(golden):
    rows = by_key(kpis.city_kpi_changes(golden), "report_date", "city")
    b, c, h = rows[(D, "bangalore")], rows[(D, "chennai")], rows[(D, "hyderabad")]
    assert (b["earnings"], b["earnings_change"], b["completion"], b["completion_change"]) == (2504, 25.2, 93.1, 3.4)
    assert (b["orders_change"], b["avg_orders_change"], b["missed_change"], b["active_pct_change"]) == (
        45.0,
        55.6,
        0.0,
        -33.0,
    )
    assert (c["earnings"], c["earnings_change"], c["completion"], c["missed_change"]) == (901, -24.9, 66.7, 300.0)
    assert (h["earnings_change"], h["completion"], h["avg_orders"], h["avg_orders_change"]) == (-100.0, 0.0, 2, -60.0)
    assert (b["orders_change_abs"], c["orders_change_abs"], h["orders_change_abs"]) == (9, 2, -5)


def test_city_metrics_cap_completion_when_no_accepted(golden):
    rows = by_key(kpis.city_metrics(golden), "day", "city")
    assert rows[(D, "hyderabad")]["completion_pct"] == 100.0
    assert rows[(D, "bangalore")]["login_hrs_mean"] == 6.0
    assert rows[(D, "bangalore")]["active_riders"] == 2 and rows[(D, "bangalore")]["total_riders"] == 3


def test_trend_with_total_excludes_non_positive_city_days(golden):
    model = ReportModel(golden)
    rows = by_key(model.trend_with_total.where("is_total"), "report_date", "day")
    assert int(rows[(D, dt.date(2024, 1, 7))]["earnings"]) == 700
    assert int(rows[(D, dt.date(2024, 1, 4))]["earnings"]) == 2300
    assert float(rows[(D, dt.date(2024, 1, 10))]["earnings"]) == 3404.5


def test_trend_context_and_series(golden):
    model = ReportModel(golden)
    ctx = by_key(model.trend_context, "report_date", "city")
    assert (ctx[(D, "bangalore")]["first_day_earnings"], ctx[(D, "bangalore")]["last_day_earnings"]) == (800, 2503)
    assert ctx[(D, "bangalore")]["trend_direction"] == "upward"
    assert ctx[(D, "chennai")]["trend_direction"] == "downward"
    assert (ctx[(D, "hyderabad")]["first_day_earnings"], ctx[(D, "hyderabad")]["trend_direction"]) == (500, "flat")
    series = by_key(model.trend_series.where(f"report_date = DATE'{D}'"), "series")
    assert series["All Cities"]["labels"] == ["Jan 04 (Thu)", "Jan 07 (Sun)", "Jan 09 (Tue)", "Jan 10 (Wed)"]
    assert series["All Cities"]["values"] == [2300, 700, 3700, 3404]
    assert series["chennai"]["values"] == [1500, None, 1200, 901]
    assert series["hyderabad"]["values"] == [None, None, 500, None]


def test_trend_extrema(golden):
    from fleetpulse.operators.trends import trend_extrema

    rows = trend_extrema(golden).where(f"report_date = DATE'{D}'").collect()
    flags = {(r["city"], r["day"]): (r["is_peak"], r["is_trough"]) for r in rows}
    assert flags[("All Cities", dt.date(2024, 1, 9))] == (True, False)
    assert flags[("All Cities", dt.date(2024, 1, 7))] == (False, True)
    assert flags[("hyderabad", dt.date(2024, 1, 9))] == (True, False)


def test_empty_report_dates_give_zero_fleet_kpis(spark, golden):
    dates = spark.createDataFrame([(dt.date(2024, 1, 11),), (dt.date(2024, 2, 1),)], "report_date date")
    model = ReportModel(golden, report_dates=dates)
    rows = by_key(model.kpi_changes, "report_date")
    after = rows[dt.date(2024, 1, 11)]
    assert after["earnings"] == 0 and after["orders_change_abs"] == -41
    assert all(after[f"{k}_change"] == -100.0 for k in kpis.CHANGED_KPIS)
    later = rows[dt.date(2024, 2, 1)]
    assert later["earnings"] == 0 and all(later[f"{k}_change"] == 0.0 for k in kpis.CHANGED_KPIS)
    assert model.city_report.join(dates, "report_date", "left_semi").count() == 0


def test_week_over_week(golden):
    rows = by_key(kpis.scope_week_over_week(golden), "report_date", "scope")
    r = rows[(D, "all")]
    assert (r["earnings_week_ago"], r["earnings_wow"]) == (9999, -66.0)
    assert r["orders_wow_abs"] == 41 - 10
    assert rows[(dt.date(2024, 1, 9), "all")]["earnings_wow"] == 0.0
