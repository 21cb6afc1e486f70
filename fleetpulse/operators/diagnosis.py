"""Rule-based diagnosis of the fleet and each city, with actions and narratives.

Per report date there is one *scope* per city with facts on that day, plus an
all-cities scope folded from those city rows (``weighted_rollup``). Each
scope is diagnosed with six ordered threshold rules and a default, the money
at stake is estimated from the earnings change, and an action and a set of
plain-language statements are derived. Everything is column expressions over
the (report date, scope) table, which has days x cities rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.rounding import pct_change, r0_long, r1, round1, trunc_long
from fleetpulse.functions.text import arrow, bold, city_label, grouped_int, money, money_abs, one_decimal_text
from fleetpulse.operators.kpis import FLEET_SCOPE, SCOPE_KPI_CHANGES_BODY_SQL
from fleetpulse.operators.model import ReportModel
from fleetpulse.operators.trends import CITY_REPORT_CTES_SQL

# Rule thresholds; comparisons are strict and the first true rule wins.
COMPLETION_DROP = -1.0  # rule 1, with MISSED_RISE
MISSED_RISE = 5.0
SUPPLY_RISE = 5.0  # rule 2: drivers change above this ...
UTILISATION_SHARE = 0.5  # ... and earnings change below this share of it
EARNINGS_RISE = 3.0  # rule 3, with orders_change_abs > 0
COMPLETION_FALL = -2.0  # rule 4
MISSED_SURGE = 10.0  # rule 5
SUPPLY_FALL = -5.0  # rule 6

# Issue label of each rule.
ISSUES = {
    1: "Low completion",
    2: "Weak utilisation",
    3: "Demand growth",
    4: "Low completion",
    5: "High missed orders",
    6: "Low supply",
    7: "Stable",
}
# Action of each rule.
ACTIONS = {1: "completion", 2: "utilisation", 3: "demand", 4: "completion", 5: "missed", 6: "default", 7: "default"}

# Sizing of recoverable money and targets.
RECOVERY_SHARE = 0.65
RECOVERY_FLOOR_SHARE = 0.04
RECOVERY_MIN = 5000.0
MISSED_CUT_SHARE = 0.10
MISSED_VALUE_SHARE = 0.08
UTILISATION_LIFT = 1.15

WEIGHTED_CHANGES = ["earnings_change", "completion_change", "orders_change", "missed_change"]

ROLLUP_COLUMNS = [
    "report_date",
    "city_count",
    "earnings",
    "accepted",
    "missed_orders",
    "active_riders",
    "orders_change_abs",
    "first_day_earnings",
    "last_day_earnings",
    "avg_orders",
    "earnings_change",
    "completion_change",
    "orders_change",
    "missed_change",
    "drivers_change",
    "trend_direction",
]


def weighted_mean(change: Column, weight: Column) -> Column:
    """``sum(change * weight) / sum(weight)``, 0.0 when the weights sum to 0.

    Products are summed as exact decimals (changes carry one decimal), so the
    result does not depend on the order in which partitions are combined.
    """
    num = F.sum(change.cast("decimal(13,1)") * weight.cast("decimal(24,6)"))
    den = F.sum(weight)
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _c(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def city_inputs(model: ReportModel, supply_rules: bool = False) -> DataFrame:
    """City report rows with D-1 earnings and the drivers change the rules read."""
    rows = model.city_report.join(model.city_previous_day, ["report_date", "city"])
    dc = pct_change(F.col("active_riders"), F.col("active_riders_yday")) if supply_rules else F.lit(0.0)
    return rows.withColumn("drivers_change", dc)


def rollup_rows(cities: DataFrame) -> DataFrame:
    """Fold each report date's city rows into one all-cities row (plus D-1 earnings)."""
    agg = cities.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sum("earnings").cast("decimal(28,6)").alias("earnings"),
        F.sum("accepted").cast("decimal(28,6)").alias("accepted"),
        F.sum("missed_orders").alias("missed_orders"),
        F.sum("active_riders").alias("active_riders"),
        F.sum("orders_change_abs").alias("orders_change_abs"),
        F.sum("first_day_earnings").alias("first_day_earnings"),
        F.sum("last_day_earnings").alias("last_day_earnings"),
        *[weighted_mean(F.col(c), F.col("earnings")).alias(c) for c in WEIGHTED_CHANGES],
        weighted_mean(F.col("drivers_change"), F.col("earnings")).alias("drivers_change"),
        F.sum("earnings_yday").cast("decimal(28,6)").alias("earnings_yday"),
    )
    return agg.select(
        "*",
        r1(F.col("accepted").cast("double") / F.greatest(F.col("active_riders"), F.lit(1))).alias("avg_orders"),
        F.when(F.col("last_day_earnings") < F.col("first_day_earnings"), F.lit("downward"))
        .otherwise(F.lit("upward"))
        .alias("trend_direction"),
    )


def weighted_rollup(model: ReportModel) -> DataFrame:
    """One all-cities row per report date with city rows: sums and earnings-weighted changes."""
    return rollup_rows(city_inputs(model)).select(*ROLLUP_COLUMNS)


SCOPE_COLUMNS = [
    "report_date",
    "scope",
    "is_total",
    "earnings",
    "earnings_yday",
    "earnings_change",
    "completion_change",
    "missed_change",
    "orders_change",
    "drivers_change",
    "orders_change_abs",
    "missed_orders",
    "active_riders",
    "avg_orders",
    "trend_direction",
    "city_count",
]


def insight_scopes(model: ReportModel, supply_rules: bool = False) -> DataFrame:
    """The (report date, scope) table the rules read: the rollup row and each city row.

    ``earnings`` is a double here. City rows lack ``avg_orders`` and read it
    as 0; their ``drivers_change`` is 0 unless ``supply_rules`` is set.
    """
    cities = city_inputs(model, supply_rules)
    rollup = rollup_rows(cities).select(
        "report_date",
        F.lit(FLEET_SCOPE).alias("scope"),
        F.lit(True).alias("is_total"),
        F.col("earnings").cast("double").alias("earnings"),
        F.col("earnings_yday").cast("double").alias("earnings_yday"),
        *WEIGHTED_CHANGES,
        "drivers_change",
        "orders_change_abs",
        "missed_orders",
        "active_riders",
        "avg_orders",
        "trend_direction",
        "city_count",
    )
    city_rows = cities.select(
        "report_date",
        F.col("city").alias("scope"),
        F.lit(False).alias("is_total"),
        F.col("earnings").cast("double").alias("earnings"),
        F.col("earnings_yday").cast("double").alias("earnings_yday"),
        *WEIGHTED_CHANGES,
        "drivers_change",
        "orders_change_abs",
        "missed_orders",
        "active_riders",
        F.lit(0.0).alias("avg_orders"),
        "trend_direction",
        F.lit(1).cast("bigint").alias("city_count"),
    )
    return rollup.unionByName(city_rows).select(*SCOPE_COLUMNS)


def rule_id(cc: Column, mc: Column, dc: Column, ec: Column, oa: Column) -> Column:
    """The first matching diagnosis rule (1-6), else 7."""
    return (
        F.when((cc < COMPLETION_DROP) & (mc > MISSED_RISE), F.lit(1))
        .when((dc > SUPPLY_RISE) & (ec < dc * UTILISATION_SHARE), F.lit(2))
        .when((ec > EARNINGS_RISE) & (oa > 0), F.lit(3))
        .when(cc < COMPLETION_FALL, F.lit(4))
        .when(mc > MISSED_SURGE, F.lit(5))
        .when(dc < SUPPLY_FALL, F.lit(6))
        .otherwise(F.lit(7))
    )


def _lookup(mapping: dict[int, str], key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def with_rules(scopes: DataFrame) -> DataFrame:
    rid = rule_id(
        _c("completion_change"), _c("missed_change"), _c("drivers_change"), _c("earnings_change"), _c("orders_change_abs")
    )
    return scopes.withColumn("rule_id", rid).withColumn("issue", _lookup(ISSUES, F.col("rule_id")))


def classify_issue(model: ReportModel) -> DataFrame:
    """Diagnosis (rule_id, issue) of every scope on every report date."""
    return with_rules(insight_scopes(model)).select("report_date", "scope", "is_total", "rule_id", "issue")


def supply_rule_diagnosis(model: ReportModel) -> DataFrame:
    """Diagnosis with the supply rules fed by the change in active riders."""
    return with_rules(insight_scopes(model, supply_rules=True)).select(
        "report_date", "scope", "drivers_change", "rule_id", "issue"
    )


def rule_fire_summary(model: ReportModel) -> DataFrame:
    """How often each rule fires, for the fleet row and for city rows."""
    return (
        classify_issue(model)
        .groupBy("rule_id", "is_total")
        .agg(
            F.count(F.lit(1)).alias("scopes"),
            F.count_distinct("report_date").alias("report_dates"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )


def with_recovery(scopes: DataFrame) -> DataFrame:
    """Add ``earnings_delta`` (from the rounded change), its exact form, and ``recovery``."""
    e = F.col("earnings")
    ec = _c("earnings_change").cast("double")
    delta = F.when(ec == -100.0, e).otherwise(e - e / (F.lit(1.0) + ec / 100.0))
    recovery = F.greatest(
        F.abs(F.col("earnings_delta")) * RECOVERY_SHARE, e * RECOVERY_FLOOR_SHARE, F.lit(RECOVERY_MIN)
    )
    return (
        scopes.withColumn("earnings_delta", delta)
        .withColumn("earnings_delta_exact", e - F.col("earnings_yday"))
        .withColumn("recovery", recovery)
    )


def recovery_estimate(model: ReportModel) -> DataFrame:
    """Money change implied by the earnings change, and the amount worth recovering."""
    return with_recovery(insight_scopes(model)).select(
        "report_date", "scope", "earnings", "earnings_change", "earnings_delta", "earnings_delta_exact", "recovery"
    )


def with_actions(scopes: DataFrame) -> DataFrame:
    """Add the action of each diagnosis, its amounts and its advice text (needs rules and recovery)."""
    action = _lookup(ACTIONS, F.col("rule_id"))
    e = F.col("earnings")
    missed = _c("missed_orders")
    avg = _c("avg_orders").cast("double")
    riders = _c("active_riders")
    amount = (
        F.when(F.col("action") == "missed", r0_long(F.abs(e * MISSED_VALUE_SHARE)))
        .when(F.col("action") == "demand", F.lit(None).cast("bigint"))
        .otherwise(r0_long(F.abs(F.col("recovery"))))
    )
    cut = F.when(F.col("action") == "missed", F.greatest(trunc_long(missed * MISSED_CUT_SHARE), F.lit(1).cast("bigint")))
    targets = (F.col("action") == "utilisation") & (riders != 0) & (avg != 0)
    out = (
        scopes.withColumn("action", action)
        .withColumn("amount_inr", amount)
        .withColumn("missed_orders_to_cut", cut)
        .withColumn("orders_from", F.when(targets, trunc_long(avg)))
        .withColumn("orders_to", F.when(targets, trunc_long(avg * UTILISATION_LIFT)))
    )
    amount_text = bold(money(F.col("amount_inr")))
    text = (
        F.when(
            F.col("action") == "missed",
            F.concat(
                F.lit("Cut missed orders by 10% (about "),
                bold(grouped_int(F.col("missed_orders_to_cut"))),
                F.lit(" orders) to recover about "),
                amount_text,
                F.lit("."),
            ),
        )
        .when(
            F.col("action") == "completion",
            F.concat(F.lit("Raise completion by about 2% to recover about "), amount_text, F.lit(".")),
        )
        .when(
            (F.col("action") == "utilisation") & F.col("orders_from").isNotNull(),
            F.concat(
                F.lit("Raise orders per rider from "),
                bold(grouped_int(F.col("orders_from"))),
                F.lit(" to "),
                bold(grouped_int(F.col("orders_to"))),
                F.lit(" to unlock about "),
                amount_text,
                F.lit("."),
            ),
        )
        .when(
            F.col("action") == "utilisation",
            F.concat(F.lit("Raise orders per active rider to unlock about "), amount_text, F.lit(".")),
        )
        .when(F.col("action") == "demand", F.lit("Orders are growing: get more riders online for the busiest hours."))
        .otherwise(F.concat(F.lit("Move idle riders to zones with waiting orders; about "), amount_text, F.lit(" is at stake.")))
    )
    return out.withColumn("action_text", text)


def action_plan(model: ReportModel) -> DataFrame:
    """Recommended action per diagnosis, with its money amount and targets."""
    scopes = with_actions(with_recovery(with_rules(insight_scopes(model))))
    return scopes.select(
        "report_date",
        "scope",
        "rule_id",
        "action",
        "amount_inr",
        "missed_orders_to_cut",
        "orders_from",
        "orders_to",
        F.col("action_text").alias("text"),
    )


def with_narrative(scopes: DataFrame) -> DataFrame:
    """Add the direction, size and sentence of the earnings, completion, orders and trend statements."""
    delta = F.col("earnings_delta")
    cc = _c("completion_change").cast("double")
    oa = _c("orders_change_abs")
    label = city_label(F.col("scope"))
    out = scopes.select(
        "*",
        (delta >= 0).alias("earnings_up"),
        r0_long(F.abs(delta)).alias("earnings_amount"),
        (oa > 0).alias("credits_orders"),
        (cc >= 0).alias("completion_up"),
        round1(F.abs(cc)).alias("completion_amount"),
        (oa >= 0).alias("orders_up"),
        F.abs(oa).cast("bigint").alias("orders_amount"),
        (delta > 0).alias("revenue_helped"),
        (F.coalesce(F.col("trend_direction"), F.lit("")) != "downward").alias("trend_up"),
        label.alias("city_label"),
    )
    earnings_text = F.concat(
        F.lit("Earnings "),
        F.when(F.col("earnings_up"), F.lit("rose")).otherwise(F.lit("fell")),
        F.lit(" "),
        arrow(F.col("earnings_up")),
        F.lit(" by "),
        bold(money_abs(delta)),
        F.when(F.col("credits_orders"), F.lit(", helped by more accepted orders")).otherwise(F.lit("")),
        F.lit("."),
    )
    completion_text = F.concat(
        F.lit("Completion "),
        F.when(F.col("completion_up"), F.lit("improved")).otherwise(F.lit("dropped")),
        F.lit(" by "),
        bold(F.concat(one_decimal_text(F.col("completion_amount")), F.lit("%"))),
        F.when(F.col("completion_up"), F.lit(", improving order conversion.")).otherwise(
            F.lit(", hurting order conversion.")
        ),
    )
    orders_text = F.concat(
        F.lit("Orders "),
        F.when(F.col("orders_up"), F.lit("up")).otherwise(F.lit("down")),
        F.lit(" by "),
        bold(grouped_int(F.col("orders_amount"))),
        F.when(F.col("revenue_helped"), F.lit(" on a day with higher earnings.")).otherwise(
            F.lit(" on a day without higher earnings.")
        ),
    )
    trend_text = F.concat(
        F.lit("Seven-day earnings of "),
        label,
        F.when(F.col("trend_up"), F.lit(" held or grew.")).otherwise(F.lit(" shrank.")),
    )
    return out.select(
        "*",
        earnings_text.alias("earnings_text"),
        completion_text.alias("completion_text"),
        orders_text.alias("orders_text"),
        trend_text.alias("trend_text"),
    )


def change_narrative(model: ReportModel) -> DataFrame:
    """Direction and size of each statement, and the statements themselves."""
    return with_narrative(with_recovery(insight_scopes(model))).select(
        "report_date",
        "scope",
        "earnings_up",
        "earnings_amount",
        "credits_orders",
        "completion_up",
        "completion_amount",
        "orders_up",
        "orders_amount",
        "revenue_helped",
        "trend_up",
        "earnings_text",
        "completion_text",
        "orders_text",
        "trend_text",
    )


def full_insights(model: ReportModel, supply_rules: bool = False) -> DataFrame:
    """Every per-scope column: inputs, rules, recovery, actions and narratives."""
    scopes = insight_scopes(model, supply_rules)
    return with_narrative(with_actions(with_recovery(with_rules(scopes))))


def insights_from_full(full: DataFrame) -> DataFrame:
    key_issue = F.when(
        F.col("is_total"),
        F.concat(F.col("issue"), F.lit(" across "), F.col("city_count").cast("string"), F.lit(" cities")),
    ).otherwise(F.col("issue"))
    return full.select(
        "report_date",
        "scope",
        "city_label",
        "rule_id",
        "city_count",
        key_issue.alias("key_issue"),
        F.struct(
            F.col("earnings_text").alias("earnings"),
            F.col("completion_text").alias("completion"),
            F.col("orders_text").alias("orders"),
        ).alias("what_changed"),
        F.col("action_text").alias("action_plan"),
        F.col("trend_text").alias("trend_line"),
    )


def city_insights(model: ReportModel) -> DataFrame:
    """The insight record of the fleet and each city on each report date."""
    return insights_from_full(full_insights(model))


def backfill_reports(model: ReportModel) -> DataFrame:
    """Diagnosis inputs and rule of every scope of every report date, in one table."""
    return with_rules(insight_scopes(model)).select(
        "report_date",
        "scope",
        "is_total",
        "earnings",
        "earnings_change",
        "completion_change",
        "missed_change",
        "drivers_change",
        "orders_change_abs",
        "trend_direction",
        "rule_id",
    )


def rollup_sign_conflicts(model: ReportModel) -> DataFrame:
    """Report dates where the all-cities insight and the fleet KPI disagree on the earnings direction."""
    rollup = weighted_rollup(model).select("report_date", F.col("earnings_change").alias("rollup_change"))
    fleet = model.kpi_changes.select("report_date", F.col("earnings_change").alias("fleet_change"))
    present = model.city_totals.select(F.col("day").alias("report_date"), "city")
    yesterday = model.city_totals.select(F.date_add("day", 1).alias("report_date"), "city")
    missing = (
        yesterday.join(present, ["report_date", "city"], "left_anti")
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("cities_missing"))
    )
    opposite = ((F.col("rollup_change") > 0) & (F.col("fleet_change") < 0)) | (
        (F.col("rollup_change") < 0) & (F.col("fleet_change") > 0)
    )
    return (
        rollup.join(fleet, "report_date")
        .where(opposite)
        .join(missing, "report_date", "left")
        .fillna({"cities_missing": 0})
        .select("report_date", "rollup_change", "fleet_change", "cities_missing")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``rider_days``) for the diagnosis tables
# whose results are fully determined (no free wording).
# ---------------------------------------------------------------------------


def _weighted_sql(change: str) -> str:
    return (
        f"COALESCE(CAST(SUM(CAST({change} AS DECIMAL(13, 1)) * CAST(earnings AS DECIMAL(24, 6))) AS DOUBLE)"
        f" / NULLIF(CAST(SUM(earnings) AS DOUBLE), 0), 0.0)"
    )


def _round1_sql(expr: str) -> str:
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE) + 0.0"


def _build_scopes_sql() -> str:
    return CITY_REPORT_CTES_SQL + f""",
city_in AS (
    SELECT r.*, COALESCE(CAST(p.G AS DOUBLE), 0.0) AS earnings_yday_d,
           CASE WHEN COALESCE(p.V, 0) = 0 THEN 0.0
                ELSE {_round1_sql("(CAST(r.active_riders AS DOUBLE) - p.V) / p.V * 100")} END AS supply_dc
    FROM report r LEFT JOIN city p ON p.scope = r.city AND p.day = r.report_date - 1
),
rollup AS (
    SELECT report_date, COUNT(*) AS city_count,
           CAST(SUM(earnings) AS DECIMAL(28, 6)) AS earnings, CAST(SUM(accepted) AS DECIMAL(28, 6)) AS accepted,
           CAST(SUM(missed_orders) AS BIGINT) AS missed_orders, CAST(SUM(active_riders) AS BIGINT) AS active_riders,
           CAST(SUM(orders_change_abs) AS BIGINT) AS orders_change_abs,
           CAST(SUM(first_day_earnings) AS BIGINT) AS first_day_earnings,
           CAST(SUM(last_day_earnings) AS BIGINT) AS last_day_earnings,
           round_even(CAST(SUM(accepted) AS DOUBLE) / GREATEST(SUM(active_riders), 1) * 10, 0) / 10 + 0.0 AS avg_orders,
           {_weighted_sql("earnings_change")} AS earnings_change,
           {_weighted_sql("completion_change")} AS completion_change,
           {_weighted_sql("orders_change")} AS orders_change,
           {_weighted_sql("missed_change")} AS missed_change,
           0.0 AS drivers_change,
           {_weighted_sql("supply_dc")} AS supply_dc,
           SUM(earnings_yday_d) AS earnings_yday_d,
           CASE WHEN SUM(last_day_earnings) < SUM(first_day_earnings) THEN 'downward' ELSE 'upward' END
               AS trend_direction
    FROM city_in GROUP BY report_date
),
insight_scopes AS (
    SELECT report_date, 'all' AS scope, TRUE AS is_total, CAST(earnings AS DOUBLE) AS earnings, earnings_yday_d,
           earnings_change, completion_change, missed_change, drivers_change, supply_dc, orders_change_abs,
           trend_direction
    FROM rollup
    UNION ALL
    SELECT report_date, city, FALSE, CAST(earnings AS DOUBLE), earnings_yday_d, earnings_change, completion_change,
           missed_change, 0.0, supply_dc, orders_change_abs, trend_direction
    FROM city_in
),
ruled AS (
    SELECT *,
           CASE WHEN completion_change < -1 AND missed_change > 5 THEN 1
                WHEN drivers_change > 5 AND earnings_change < drivers_change * 0.5 THEN 2
                WHEN earnings_change > 3 AND orders_change_abs > 0 THEN 3
                WHEN completion_change < -2 THEN 4
                WHEN missed_change > 10 THEN 5
                WHEN drivers_change < -5 THEN 6
                ELSE 7 END AS rule_id,
           CASE WHEN completion_change < -1 AND missed_change > 5 THEN 1
                WHEN supply_dc > 5 AND earnings_change < supply_dc * 0.5 THEN 2
                WHEN earnings_change > 3 AND orders_change_abs > 0 THEN 3
                WHEN completion_change < -2 THEN 4
                WHEN missed_change > 10 THEN 5
                WHEN supply_dc < -5 THEN 6
                ELSE 7 END AS supply_rule_id
    FROM insight_scopes
)
"""


SCOPES_SQL = _build_scopes_sql()

ISSUE_SQL = "CASE {col} " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in ISSUES.items()) + " END"

WEIGHTED_ROLLUP_SQL = SCOPES_SQL + f"SELECT {', '.join(ROLLUP_COLUMNS)} FROM rollup"

CLASSIFY_ISSUE_SQL = (
    SCOPES_SQL
    + "SELECT report_date, scope, is_total, CAST(rule_id AS INTEGER) AS rule_id, "
    + ISSUE_SQL.format(col="rule_id")
    + " AS issue FROM ruled"
)

SUPPLY_RULE_DIAGNOSIS_SQL = (
    SCOPES_SQL
    + "SELECT report_date, scope, supply_dc AS drivers_change, CAST(supply_rule_id AS INTEGER) AS rule_id, "
    + ISSUE_SQL.format(col="supply_rule_id")
    + " AS issue FROM ruled"
)

BACKFILL_REPORTS_SQL = SCOPES_SQL + """
SELECT report_date, scope, is_total, earnings, earnings_change, completion_change, missed_change, drivers_change,
       orders_change_abs, trend_direction, CAST(rule_id AS INTEGER) AS rule_id
FROM ruled
"""

RULE_FIRE_SUMMARY_SQL = SCOPES_SQL + """
SELECT CAST(rule_id AS INTEGER) AS rule_id, is_total, COUNT(*) AS scopes, COUNT(DISTINCT report_date) AS report_dates,
       MIN(report_date) AS first_date, MAX(report_date) AS last_date
FROM ruled GROUP BY rule_id, is_total
"""

RECOVERY_ESTIMATE_SQL = SCOPES_SQL + """,
rec AS (
    SELECT report_date, scope, earnings, COALESCE(earnings_change, 0.0) AS earnings_change,
           CASE WHEN COALESCE(earnings_change, 0.0) = -100 THEN earnings
                ELSE earnings - earnings / (1 + COALESCE(earnings_change, 0.0) / 100) END AS earnings_delta,
           earnings - earnings_yday_d AS earnings_delta_exact
    FROM insight_scopes
)
SELECT *, GREATEST(ABS(earnings_delta) * 0.65, earnings * 0.04, 5000.0) AS recovery FROM rec
"""

ROLLUP_SIGN_CONFLICTS_SQL = SCOPES_SQL + f""",
present AS (SELECT day, scope AS city FROM city),
missing AS (
    SELECT y.day + 1 AS report_date, COUNT(*) AS cities_missing
    FROM present y LEFT JOIN present t ON t.city = y.city AND t.day = y.day + 1
    WHERE t.city IS NULL GROUP BY y.day + 1
),
fleet_changes AS ({SCOPE_KPI_CHANGES_BODY_SQL})
SELECT r.report_date, r.earnings_change AS rollup_change, f.earnings_change AS fleet_change,
       COALESCE(m.cities_missing, 0) AS cities_missing
FROM rollup r JOIN fleet_changes f ON f.report_date = r.report_date AND f.is_total
LEFT JOIN missing m ON m.report_date = r.report_date
WHERE (r.earnings_change > 0 AND f.earnings_change < 0) OR (r.earnings_change < 0 AND f.earnings_change > 0)
"""
