"""Daily KPIs for the fleet and for each city, and their day-over-day changes.

Plan shape. Facts are reduced once to one row per (day, city, rider); that is
the only shuffle of fact-sized data, and its partial aggregation collapses a
hot rider (a shared pool account) on the map side. City rows group that
result by (day, city); fleet rows group it by (day, rider) first, so a rider
active in two cities counts once for the fleet. Everything after that works
on days x cities rows.

Definitions for one scope and day: G, A, N are the exact sums of gmv,
accepted_pings and net_orders (nulls as 0); T counts distinct mobile values,
V those with a row where gmv > 0, and d = max(V, 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.rounding import pct_change, r0_exact, r0_long, r1, trunc_long

FLEET_SCOPE = "all"
KPI_NAMES = ["earnings", "avg_earnings", "completion", "orders", "avg_orders", "missed", "active_riders", "active_pct"]
# KPIs that get a previous-day value and a percentage change.
CHANGED_KPIS = ["earnings", "avg_earnings", "completion", "orders", "avg_orders", "missed", "active_pct"]
SUMS = ["G", "A", "N", "R", "L"]


def _m(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def rider_day_totals(facts: DataFrame, keys: Sequence[str] = ("day", "city", "mobile")) -> DataFrame:
    """One row per (day, city, mobile): measure sums, row count and whether gmv > 0 anywhere."""
    # Joins with a list of days need this filter; stated here, every branch has it and shares one shuffle.
    return facts.where("day is not null").groupBy(*keys).agg(
        F.sum(_m("gmv")).alias("G"),
        F.sum(_m("accepted_pings")).alias("A"),
        F.sum(_m("net_orders")).alias("N"),
        F.sum(_m("rider_rejected")).alias("R"),
        F.sum(_m("login_hrs")).alias("L"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or(F.col("gmv") > 0), F.lit(False)).alias("active"),
    )


def _scope_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(c).cast("decimal(28,6)").alias(c) for c in SUMS],
        F.sum("rows").alias("rows"),
        F.count("mobile").alias("T"),
        F.count(F.when(F.col("active"), F.col("mobile"))).alias("V"),
    )


def day_spine(facts: DataFrame, column: str = "day") -> DataFrame:
    """Every calendar day from the first to the last fact day, as ``column``."""
    bounds = facts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(column))


def city_day_totals(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per (day, city) with rows: G, A, N, R, L, rows, T, V."""
    totals = rider_day_totals(facts) if totals is None else totals
    return _scope_sums(totals, ["day", "city"])


def fleet_day_totals(facts: DataFrame, totals: DataFrame | None = None, days: DataFrame | None = None) -> DataFrame:
    """Per day (zeros on empty days): G, A, N, R, L, rows, T, V.

    ``days`` (one column ``day``) lists the days to report; by default every
    day from the first to the last fact day.
    """
    if totals is None:
        # Fleet only: one reduction per (day, rider), no city needed.
        per_rider = rider_day_totals(facts, ("day", "mobile"))
    else:
        per_rider = totals.groupBy("day", "mobile").agg(
            *[F.sum(c).alias(c) for c in SUMS], F.sum("rows").alias("rows"), F.bool_or("active").alias("active")
        )
    fleet = _scope_sums(per_rider, ["day"])
    zero = {c: 0 for c in [*SUMS, "rows", "T", "V"]}
    spine = day_spine(facts) if days is None else days
    return spine.join(fleet, "day", "left").fillna(zero)


def scope_day_totals(facts: DataFrame) -> DataFrame:
    """Fleet rows (scope 'all') on every day of the span plus city rows where a city has facts."""
    totals = rider_day_totals(facts)
    fleet = fleet_day_totals(facts, totals).select(
        "day", F.lit(FLEET_SCOPE).alias("scope"), F.lit(True).alias("is_total"), *SUMS, "rows", "T", "V"
    )
    cities = city_day_totals(facts, totals).select(
        "day", F.col("city").alias("scope"), F.lit(False).alias("is_total"), *SUMS, "rows", "T", "V"
    )
    return fleet.unionByName(cities)


def _active_pct() -> Column:
    """Share of active riders in percent; 0 without riders, as on days whose rows all lack a phone number."""
    share = r0_long(F.col("V").cast("double") / F.col("T") * 100.0)
    return F.when(F.col("T") == 0, F.lit(0).cast("bigint")).otherwise(share).alias("active_pct")


def kpi_columns() -> list[Column]:
    """The eight report KPIs from G, A, N, T, V (fleet formulas)."""
    d = F.greatest(F.col("V"), F.lit(1))
    g, a, n = (F.col(c).cast("double") for c in ("G", "A", "N"))
    return [
        r0_exact(F.col("G")).alias("earnings"),
        r0_long(g / d).alias("avg_earnings"),
        F.when(F.col("A") == 0, F.lit(0.0)).otherwise(r1(F.least(n / a * 100.0, F.lit(100.0)))).alias("completion"),
        trunc_long(F.col("A")).alias("orders"),
        r0_long(n / d).alias("avg_orders"),
        F.greatest(trunc_long(F.col("A") - F.col("N")), F.lit(0).cast("bigint")).alias("missed"),
        F.col("V").cast("bigint").alias("active_riders"),
        _active_pct(),
    ]


def with_kpis(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.select(*keys, *kpi_columns())


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Fleet KPIs for every day from the first to the last fact day; empty days give zeros."""
    return with_kpis(fleet_day_totals(facts), ["day"])


def scope_kpis_for_days(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Fleet and city KPIs of the given days only (column ``day``); a day without facts gives zero fleet KPIs."""
    # Restricted here, not after the sums, both halves read the same reduction of the facts.
    totals = rider_day_totals(facts.join(days, "day", "left_semi"))
    fleet = fleet_day_totals(facts, totals, days).select(
        "day", F.lit(FLEET_SCOPE).alias("scope"), F.lit(True).alias("is_total"), *SUMS, "rows", "T", "V"
    )
    cities = city_day_totals(facts, totals).select(
        "day", F.col("city").alias("scope"), F.lit(False).alias("is_total"), *SUMS, "rows", "T", "V"
    )
    return with_kpis(fleet.unionByName(cities), ["day", "scope", "is_total"])


def daily_scope_kpis(facts: DataFrame) -> DataFrame:
    """Fleet and per-city daily KPIs in one table; fleet counts are distinct over all cities."""
    return with_kpis(scope_day_totals(facts), ["day", "scope", "is_total"])


def with_offset_changes(
    kpis: DataFrame, keys: Sequence[str], days: int = 1, prev_suffix: str = "yday", change_suffix: str = "change"
) -> DataFrame:
    """Pair each row with the row of the same keys exactly ``days`` calendar days earlier.

    A ``RANGE`` frame of exactly ``days`` back over the day number, not
    ``lag``: a missing earlier day reads as zeros. The fleet table has no
    keys, so its window is one partition of one row per day. Output is keyed
    by ``report_date``.
    """
    day_no = F.unix_date(F.col("day"))
    w = Window.partitionBy(*keys).orderBy(day_no).rangeBetween(-days, -days)
    prev = [
        F.coalesce(F.max(k).over(w), F.lit(0.0 if k == "completion" else 0)).alias(f"{k}_{prev_suffix}")
        for k in CHANGED_KPIS
    ]
    joined = kpis.select("*", *prev)
    changes = [
        pct_change(F.col(k), F.col(f"{k}_{prev_suffix}")).alias(f"{k}_{change_suffix}") for k in CHANGED_KPIS
    ]
    return joined.select(
        F.col("day").alias("report_date"),
        *keys,
        *KPI_NAMES,
        *[f"{k}_{prev_suffix}" for k in CHANGED_KPIS],
        *changes,
        (F.col("orders") - F.col(f"orders_{prev_suffix}")).alias(f"orders_{change_suffix}_abs"),
    )


def with_changes(kpis: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each row with the previous calendar day of the same keys (zeros when it has no row)."""
    return with_offset_changes(kpis, keys, 1, "yday", "change")


def kpi_changes(facts: DataFrame) -> DataFrame:
    """Fleet KPIs of each report date beside those of the previous calendar day."""
    return with_changes(daily_kpis(facts), [])


def scope_kpi_changes(facts: DataFrame) -> DataFrame:
    """Fleet and city KPIs with previous-day values and changes, for every report date."""
    return with_changes(daily_scope_kpis(facts), ["scope", "is_total"])


def scope_week_over_week(facts: DataFrame) -> DataFrame:
    """Fleet and city KPIs of every report date against the same weekday one week earlier.

    Ride-hailing demand follows the week, so a change against the previous
    day flags every weekend; the week-over-week change separates that
    seasonality from real movement. Same rows and formulas as
    ``scope_kpi_changes``, with ``_week_ago`` values and ``_wow`` changes.
    """
    return with_offset_changes(daily_scope_kpis(facts), ["scope", "is_total"], 7, "week_ago", "wow")


def city_week_over_week(facts: DataFrame) -> DataFrame:
    """Each city's KPIs beside those of the same weekday a week earlier; zeros where it had no rows on that day.

    Separates weekly seasonality from real drops. A row depends on its city's facts of these two days only.
    """
    return with_offset_changes(with_kpis(city_day_totals(facts), ["day", "city"]), ["city"], 7, "last_week", "change")


def city_kpi_changes(facts: DataFrame) -> DataFrame:
    """Per (report date, city with rows): fleet formulas on the city's rows, with changes."""
    city_kpis = with_kpis(city_day_totals(facts), ["day", "city"])
    return with_changes(city_kpis, ["city"])


CHANGE_COLUMNS = [f"{k}_change" for k in CHANGED_KPIS] + ["orders_change_abs"]


def city_changes(facts: DataFrame) -> DataFrame:
    """Per report date and city: the seven changes and ``orders_change_abs``."""
    return city_kpi_changes(facts).select("report_date", "city", *CHANGE_COLUMNS)


def city_rider_counts(facts: DataFrame) -> DataFrame:
    """Per (day, city): all riders, riders with positive earnings, and the active share."""
    return rider_counts_from_totals(city_day_totals(facts))


def rider_counts_from_totals(city_totals: DataFrame) -> DataFrame:
    return city_totals.select(
        "day",
        "city",
        F.col("T").alias("total_riders"),
        F.col("V").alias("active_riders"),
        _active_pct(),
    )


def city_metrics_from_totals(totals: DataFrame) -> DataFrame:
    d = F.greatest(F.col("V"), F.lit(1))
    g, a, n = (F.col(c).cast("double") for c in ("G", "A", "N"))
    return totals.select(
        "day",
        "city",
        F.col("G").alias("earnings"),
        F.col("A").alias("accepted"),
        F.col("N").alias("net_orders"),
        F.col("R").alias("rider_rejected"),
        (F.col("L") / F.col("rows")).cast("double").alias("login_hrs_mean"),
        F.col("T").alias("total_riders"),
        F.col("V").alias("active_riders"),
        _active_pct(),
        r0_long(g / d).alias("avg_earnings"),
        r0_long(n / d).alias("avg_trips"),
        F.greatest(trunc_long(F.col("A") - F.col("N")), F.lit(0).cast("bigint")).alias("missed_orders"),
        r1(F.least(n / F.greatest(a, F.lit(1.0)) * 100.0, F.lit(100.0))).alias("completion_pct"),
    )


def city_metrics(facts: DataFrame) -> DataFrame:
    """Per (day, city): sums, mean login hours, rider counts and derived metrics (city formulas)."""
    return city_metrics_from_totals(city_day_totals(facts))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``rider_days``) stating what each query
# returns; the tests compare the operators above with it.
# ---------------------------------------------------------------------------

SCOPE_TOTALS_SQL = """
facts AS (
    SELECT day, city, mobile,
           COALESCE(gmv, 0) AS g, COALESCE(accepted_pings, 0) AS a, COALESCE(net_orders, 0) AS n,
           COALESCE(rider_rejected, 0) AS r, COALESCE(login_hrs, 0) AS l, gmv > 0 AS pos
    FROM rider_days
),
spine AS (
    SELECT CAST(unnest(generate_series(MIN(day)::TIMESTAMP, MAX(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
    FROM rider_days
),
fleet_raw AS (
    SELECT day, SUM(g) AS G, SUM(a) AS A, SUM(n) AS N, SUM(r) AS R, SUM(l) AS L, COUNT(*) AS rows_,
           COUNT(DISTINCT mobile) AS T, COUNT(DISTINCT CASE WHEN pos THEN mobile END) AS V
    FROM facts GROUP BY day
),
fleet AS (
    SELECT spine.day, 'all' AS scope, TRUE AS is_total,
           COALESCE(G, 0) AS G, COALESCE(A, 0) AS A, COALESCE(N, 0) AS N, COALESCE(R, 0) AS R,
           COALESCE(L, 0) AS L, COALESCE(rows_, 0) AS rows_, COALESCE(T, 0) AS T, COALESCE(V, 0) AS V
    FROM spine LEFT JOIN fleet_raw USING (day)
),
city AS (
    SELECT day, city AS scope, FALSE AS is_total, SUM(g) AS G, SUM(a) AS A, SUM(n) AS N, SUM(r) AS R,
           SUM(l) AS L, COUNT(*) AS rows_, COUNT(DISTINCT mobile) AS T,
           COUNT(DISTINCT CASE WHEN pos THEN mobile END) AS V
    FROM facts GROUP BY day, city
),
scopes AS (SELECT * FROM fleet UNION ALL SELECT * FROM city)
"""

KPI_SELECT_SQL = """
    CAST(round_even(G, 0) AS BIGINT) AS earnings,
    CAST(round_even(CAST(G AS DOUBLE) / GREATEST(V, 1), 0) AS BIGINT) AS avg_earnings,
    CASE WHEN A = 0 THEN 0.0
         ELSE round_even(LEAST(CAST(N AS DOUBLE) / CAST(A AS DOUBLE) * 100, 100) * 10, 0) / 10 + 0.0 END AS completion,
    CAST(trunc(A) AS BIGINT) AS orders,
    CAST(round_even(CAST(N AS DOUBLE) / GREATEST(V, 1), 0) AS BIGINT) AS avg_orders,
    GREATEST(CAST(trunc(A - N) AS BIGINT), 0) AS missed,
    CAST(V AS BIGINT) AS active_riders,
    CASE WHEN T = 0 THEN 0 ELSE CAST(round_even(CAST(V AS DOUBLE) / T * 100, 0) AS BIGINT) END AS active_pct
"""


def _pct_sql(k: str) -> str:
    return (
        f"CASE WHEN COALESCE(p.{k}, 0) = 0 THEN 0.0 "
        f"ELSE CAST(printf('%.1f', (CAST(k.{k} AS DOUBLE) - p.{k}) / p.{k} * 100) AS DOUBLE) + 0.0 END AS {k}_change"
    )


SCOPE_KPIS_SQL = f"""
WITH {SCOPE_TOTALS_SQL},
kpis AS (SELECT day, scope, is_total, {KPI_SELECT_SQL} FROM scopes)
"""

def _offset_changes_sql(days: int, prev_suffix: str, change_suffix: str) -> str:
    return (
        "SELECT k.day AS report_date, k.scope, k.is_total, "
        + ", ".join(f"k.{c}" for c in KPI_NAMES)
        + ", "
        + ", ".join(f"COALESCE(p.{c}, 0) AS {c}_{prev_suffix}" for c in CHANGED_KPIS)
        + ", "
        + ", ".join(_pct_sql(c).replace(f"AS {c}_change", f"AS {c}_{change_suffix}") for c in CHANGED_KPIS)
        + f", k.orders - COALESCE(p.orders, 0) AS orders_{change_suffix}_abs "
        + f"FROM kpis k LEFT JOIN kpis p ON p.scope = k.scope AND p.is_total = k.is_total AND p.day = k.day - {days}"
    )


SCOPE_KPI_CHANGES_BODY_SQL = _offset_changes_sql(1, "yday", "change")

DAILY_KPIS_SQL = SCOPE_KPIS_SQL + f"SELECT day, {', '.join(KPI_NAMES)} FROM kpis WHERE is_total"

DAILY_SCOPE_KPIS_SQL = SCOPE_KPIS_SQL + f"SELECT day, scope, is_total, {', '.join(KPI_NAMES)} FROM kpis"

SCOPE_KPI_CHANGES_SQL = SCOPE_KPIS_SQL + SCOPE_KPI_CHANGES_BODY_SQL

SCOPE_WEEK_OVER_WEEK_SQL = SCOPE_KPIS_SQL + _offset_changes_sql(7, "week_ago", "wow")

KPI_CHANGES_SQL = (
    f"{SCOPE_KPIS_SQL}, ch AS ({SCOPE_KPI_CHANGES_BODY_SQL}) "
    "SELECT * EXCLUDE (scope, is_total) FROM ch WHERE is_total"
)

CITY_CHANGES_SQL = (
    f"{SCOPE_KPIS_SQL}, ch AS ({SCOPE_KPI_CHANGES_BODY_SQL}) "
    f"SELECT report_date, scope AS city, {', '.join(CHANGE_COLUMNS)} FROM ch WHERE NOT is_total"
)

CITY_RIDER_COUNTS_SQL = f"""
WITH {SCOPE_TOTALS_SQL}
SELECT day, scope AS city, T AS total_riders, V AS active_riders,
       CAST(round_even(CAST(V AS DOUBLE) / T * 100, 0) AS BIGINT) AS active_pct
FROM scopes WHERE NOT is_total
"""

CITY_METRICS_SELECT_SQL = """
SELECT day, scope AS city,
       CAST(G AS DECIMAL(28, 6)) AS earnings, CAST(A AS DECIMAL(28, 6)) AS accepted,
       CAST(N AS DECIMAL(28, 6)) AS net_orders, CAST(R AS DECIMAL(28, 6)) AS rider_rejected,
       CAST(L AS DOUBLE) / rows_ AS login_hrs_mean,
       T AS total_riders, V AS active_riders,
       CAST(round_even(CAST(V AS DOUBLE) / T * 100, 0) AS BIGINT) AS active_pct,
       CAST(round_even(CAST(G AS DOUBLE) / GREATEST(V, 1), 0) AS BIGINT) AS avg_earnings,
       CAST(round_even(CAST(N AS DOUBLE) / GREATEST(V, 1), 0) AS BIGINT) AS avg_trips,
       GREATEST(CAST(trunc(A - N) AS BIGINT), 0) AS missed_orders,
       round_even(LEAST(CAST(N AS DOUBLE) / GREATEST(CAST(A AS DOUBLE), 1) * 100, 100) * 10, 0) / 10 + 0.0
           AS completion_pct
FROM scopes WHERE NOT is_total
"""

CITY_METRICS_SQL = f"WITH {SCOPE_TOTALS_SQL} {CITY_METRICS_SELECT_SQL}"
