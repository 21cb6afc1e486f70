"""The log of report runs: which date each run reported, and what it could see.

A run reports the date given on its command line, else the configured
manual date when the mode is exactly ``manual``, else the day before it
started. Its window is the seven days ending at that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.parsing import coerce_number
from fleetpulse.operators.cleaning import ORDER_KEY, first_rows
from fleetpulse.operators.kpis import kpi_columns, with_changes
from fleetpulse.operators.trends import WINDOW_DAYS

# A run date: 4-digit year, 1- or 2-digit month and day, nothing else.
RUN_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
MANUAL_MODE = "manual"
# Measures behind the fleet KPIs.
REPLAYED = ["gmv", "accepted_pings", "net_orders"]
# Earlier days from which a run learns how much still arrives late.
LATENESS_DAYS = 35


def parse_run_date(text: Column) -> Column:
    """A strict ``yyyy-M-d`` date, or null (no spaces, a real calendar date)."""
    year = F.regexp_extract(text, RUN_DATE, 1).cast("int")
    month = F.regexp_extract(text, RUN_DATE, 2).cast("int")
    day = F.regexp_extract(text, RUN_DATE, 3).cast("int")
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(text.rlike(RUN_DATE), F.to_date(ts))


def resolve_report_dates(report_runs: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Report date, window and status of every logged run; a bad date fails that run only."""
    source = (
        F.when(F.col("cli_date").isNotNull(), F.lit("cli"))
        .when(F.col("mode") == F.lit(MANUAL_MODE), F.lit("manual"))
        .otherwise(F.lit("auto"))
    )
    report_date = (
        F.when(F.col("source") == "cli", parse_run_date(F.col("cli_date")))
        .when(F.col("source") == "manual", parse_run_date(F.col("manual_date")))
        .otherwise(F.date_sub(F.to_date("requested_at"), 1))
    )
    runs = report_runs.withColumn("source", source).withColumn("report_date", report_date)
    return runs.select(
        "run_id",
        "source",
        "report_date",
        F.date_sub("report_date", n - 1).alias("window_start"),
        F.col("report_date").alias("window_end"),
        F.when(F.col("report_date").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid_date")).alias("status"),
    )


def resolved_runs(report_runs: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Runs whose date resolved, with their start time."""
    resolved = resolve_report_dates(report_runs, n).where(F.col("status") == "ok")
    return resolved.join(report_runs.select("run_id", "requested_at"), "run_id")


def report_run_history(report_runs: DataFrame) -> DataFrame:
    """Per report date: number of runs, first and last start, the current run and the sources used."""
    runs = resolved_runs(report_runs)
    latest = F.max_by(F.col("run_id"), F.struct("requested_at", "run_id"))
    return runs.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("requested_at").alias("first_run_at"),
        F.max("requested_at").alias("last_run_at"),
        latest.alias("current_run_id"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )


def run_window_days(report_runs: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """One row per (resolved run, day of its window)."""
    return resolved_runs(report_runs, n).select(
        "run_id",
        "report_date",
        "requested_at",
        F.explode(F.sequence(F.col("window_start"), F.col("window_end"))).alias("day"),
    )


def stale_report_runs(report_runs: DataFrame, rows: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Per resolved run: rows of its window, and those that reached the export after it started.

    ``rows`` holds one row per usable parsed tab row with ``day`` and
    ``synced_at``. Rows are counted per day and by how many of the day's runs
    had started before they arrived; only these counts are joined with the
    runs, so no row is copied or shuffled.
    """

    def runs_before(time: str) -> Column:
        return F.size(F.filter("starts", lambda start: start < F.col(time)))

    runs = resolved_runs(report_runs, n)
    run_days = run_window_days(report_runs, n)
    starts = run_days.groupBy("day").agg(F.collect_set("requested_at").alias("starts"))
    arrivals = rows.join(starts, "day").groupBy("day", runs_before("synced_at").alias("arrival")).agg(F.count(F.lit(1)).alias("n"))
    late = F.col("requested_at").isNotNull() & (F.col("arrival") > F.col("start"))
    counts = (
        run_days.join(starts, "day")
        .select("run_id", "requested_at", "day", runs_before("requested_at").alias("start"))
        .join(arrivals, "day")
        .groupBy("run_id")
        .agg(F.sum("n").alias("rows_in_window"), F.sum(F.when(late, F.col("n"))).alias("rows_late"))
    )
    return (
        runs.select("run_id", "report_date")
        .join(counts, "run_id", "left")
        .fillna({"rows_in_window": 0, "rows_late": 0})
        .select("run_id", "report_date", "rows_in_window", "rows_late", (F.col("rows_late") > 0).alias("stale"))
    )


def report_corrections(report_runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Published fleet figures that later arrivals have made wrong, with their corrected values.

    Compares, for the current run of every report date, what it could see with what the same report shows once every
    row has arrived: one row per differing ``metric``, previous-day values aside. Reports that are still right give none.
    """
    current = report_run_history(report_runs).select(F.col("current_run_id").alias("run_id"))
    runs = resolved_runs(report_runs).join(current, "run_id", "left_semi")
    versions = F.explode(F.array(*(F.struct("run_id", F.lit(version).alias("version")) for version in ("published", "corrected"))))
    run_days = _run_days(runs)
    totals = _seen_totals(run_days, rows)
    days = _run_days(runs.select("report_date", "requested_at", versions.alias("run_id")))
    seen = F.when(F.col("run_id.version") == "corrected", F.col("in_all")).when(F.col("day") == F.col("report_date"), F.col("on_day")).otherwise(F.col("day_after"))
    figures = _figures(days, days.join(totals, "day").select("run_id", "day", seen.alias("seen")).select("run_id", "day", "seen.*"))
    metrics = [name for name in figures.columns if name not in {"run_id", "report_date"} and not name.endswith("_yday")]
    each = F.array(*(F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in metrics))
    values = figures.select("report_date", "run_id.*", F.inline(each)).groupBy("report_date", "run_id", "metric").agg(
        *(F.max(F.when(F.col("version") == version, F.col("value"))).alias(version) for version in ("published", "corrected"))
    )
    return values.where("published != corrected")


def _seen_totals(run_days: DataFrame, rows: DataFrame) -> DataFrame:
    """Per day the sums and rider counts that its own report saw (``on_day``), that the next day's saw (``day_after``), and of all rows (``in_all``).

    Needs at most one run per report date. Each row is shuffled once, not once for every run that saw it.
    """
    own = F.col("day") == F.col("report_date")
    starts = run_days.groupBy("day").agg(
        F.max(F.when(own, F.col("requested_at"))).alias("on_day"), F.max(F.when(~own, F.col("requested_at"))).alias("day_after")
    )
    row = F.struct(*ORDER_KEY, *REPLAYED)
    views = {v: F.coalesce(F.col("synced_at") <= F.col(v), F.lit(True)) for v in ("on_day", "day_after")} | {"in_all": F.lit(True)}
    numbers = rows.select("day", "mobile", "ts", "synced_at", *ORDER_KEY, *[coerce_number(F.col(m)).alias(m) for m in REPLAYED])
    # One line per day with a report, however many rows there are: small enough to go to the rows, so that these stay.
    firsts = numbers.join(F.broadcast(starts), "day").groupBy("mobile", "ts").agg(*(F.min(F.when(seen, row)).alias(v) for v, seen in views.items()))
    per_rider = firsts.groupBy(F.to_date("ts").alias("day"), "mobile").agg(
        *(F.sum(f"{v}.{m}").alias(f"{v}_{m}") for v in views for m in REPLAYED),
        *(F.count(v).alias(f"{v}_rows") for v in views),
        *(F.bool_or(F.col(f"{v}.gmv") > 0).alias(f"{v}_active") for v in views),
    )
    return per_rider.groupBy("day").agg(
        *(
            F.struct(
                *(F.sum(f"{v}_{m}").alias(name) for m, name in zip(REPLAYED, "GAN", strict=True)),
                F.count(F.when(F.col(f"{v}_rows") > 0, F.col("mobile"))).alias("T"),
                F.count(F.when(F.col(f"{v}_active"), F.col("mobile"))).alias("V"),
            ).alias(v)
            for v in views
        )
    )


def replay_report_runs(report_runs: DataFrame, rows: DataFrame) -> DataFrame:
    """The fleet KPI record each run could have produced from the rows that had arrived when it started.

    ``rows`` are usable parsed tab rows (``parsed_rows``). A run's record
    needs only the days D and D-1, so each row is tagged with the runs for
    which its day is D or D-1 and it had arrived, then deduplicated per (run,
    mobile, ts), which drops export copies too, and aggregated per (run, day)
    with the fleet formulas.
    """
    return _replay(resolved_runs(report_runs).select("run_id", "report_date", "requested_at"), rows)


def _run_days(runs: DataFrame) -> DataFrame:
    """The two days that the figures of each run need: its report date and the day before."""
    return runs.select(
        "run_id", "report_date", "requested_at", F.explode(F.array("report_date", F.date_sub("report_date", 1))).alias("day")
    )


def _replay(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Replay ``runs`` (``run_id``, ``report_date``, ``requested_at``); one without a start sees every row."""
    run_days = _run_days(runs)
    seen = rows.join(run_days, "day").where(F.coalesce(F.col("synced_at") <= F.col("requested_at"), F.lit(True)))
    firsts = first_rows(seen, REPLAYED, keys=["run_id", "mobile", "ts"])
    facts = firsts.select(
        "run_id",
        "mobile",
        F.to_date("ts").alias("day"),
        *[coerce_number(F.col(m)).alias(m) for m in REPLAYED],
    )
    per_rider = facts.groupBy("run_id", "day", "mobile").agg(
        F.sum("gmv").alias("G"),
        F.sum("accepted_pings").alias("A"),
        F.sum("net_orders").alias("N"),
        F.bool_or(F.col("gmv") > 0).alias("active"),
    )
    per_day = per_rider.groupBy("run_id", "day").agg(
        F.sum("G").alias("G"),
        F.sum("A").alias("A"),
        F.sum("N").alias("N"),
        F.count("mobile").alias("T"),
        F.count(F.when(F.col("active"), F.col("mobile"))).alias("V"),
    )
    return _figures(run_days, per_day)


def _figures(run_days: DataFrame, per_day: DataFrame) -> DataFrame:
    """The fleet KPI record of each run from its sums and rider counts ``per_day``; a day without any counts as zero.

    Both days of a run are compared in one pass: joining one to the other would compute ``per_day`` twice.
    """
    filled = run_days.join(per_day, ["run_id", "day"], "left").fillna({"G": 0, "A": 0, "N": 0, "T": 0, "V": 0})
    kpis = filled.select("run_id", F.col("report_date").alias("reported"), "day", *kpi_columns())
    changes = with_changes(kpis, ["run_id", "reported"]).where("report_date = reported")
    return changes.select("run_id", "report_date", *[c for c in changes.columns if c not in {"run_id", "report_date", "reported"}])


def _expected_earnings(runs: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """Per run, the earnings of its report date so far, raised as those of the ``n`` days before it, taken together, have risen.

    An earlier day is compared with itself: what it had when it was as old as the report date is at the run, and what it
    has at the run. Only whole hours before the run's start count, and a row counts as it first arrived, so nothing
    that arrives later matters.
    """
    first = F.min(F.struct("synced_at", *ORDER_KEY, "gmv")).alias("first")
    arrived = F.date_trunc("hour", "first.synced_at").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(1))
    arrivals = rows.groupBy("mobile", "ts").agg(first).groupBy(F.to_date("ts").alias("day"), arrived.alias("arrived"))
    hours = arrivals.agg(F.sum(coerce_number(F.col("first.gmv"))).cast("double").alias("gmv"))

    days = runs.select("run_id", "report_date", "requested_at", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("earlier"))
    seen = days.withColumn("day", F.date_sub("report_date", F.col("earlier"))).join(hours, "day").where("arrived <= requested_at")
    in_time = F.timestamp_diff("DAY", F.col("arrived"), F.col("requested_at")) >= F.col("earlier")
    parts = {"so_far": F.col("earlier") == 0, "before": (F.col("earlier") > 0) & in_time, "after": F.col("earlier") > 0}
    sums = seen.groupBy("run_id").agg(*(F.sum(F.when(part, F.col("gmv"))).alias(name) for name, part in parts.items()))
    return sums.where("before > 0 and after > 0").select("run_id", (F.col("so_far") * F.col("after") / F.col("before")).alias("expected"))


def final_earnings_estimate(report_runs: DataFrame, rows: DataFrame, daily: DataFrame, n: int = LATENESS_DAYS) -> DataFrame:
    """What each run reported as its day's earnings, what it could expect them to become, and what they became.

    The estimate adds what usually arrives later, judged by rows that had arrived when the run started. Without earlier days to learn from it equals the reported earnings. ``rows`` are usable parsed tab rows
    and ``daily`` the fleet KPIs once all rows are in.
    """
    runs = resolved_runs(report_runs).select("run_id", "report_date", "requested_at")
    reported = _replay(runs, rows).select("run_id", "report_date", F.col("earnings").alias("reported_earnings"))
    final = daily.select(F.col("day").alias("report_date"), F.col("earnings").alias("final_earnings"))
    return (
        reported.join(_expected_earnings(runs, rows, n), "run_id", "left")
        .join(final, "report_date", "left")
        .select(
            "run_id",
            "report_date",
            "reported_earnings",
            F.coalesce("expected", F.col("reported_earnings").cast("double")).alias("estimated_earnings"),
            F.coalesce("final_earnings", F.lit(0)).cast("bigint").alias("final_earnings"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``report_runs``).
# ---------------------------------------------------------------------------

RESOLVED_RUNS_CTES_SQL = f"""
WITH src AS (
    SELECT *, CASE WHEN cli_date IS NOT NULL THEN 'cli' WHEN mode = '{MANUAL_MODE}' THEN 'manual' ELSE 'auto' END AS source
    FROM report_runs
),
resolved AS (
    SELECT *,
           CASE source
               WHEN 'auto' THEN CAST(requested_at AS DATE) - 1
               ELSE CASE WHEN regexp_full_match(CASE source WHEN 'cli' THEN cli_date ELSE manual_date END,
                                                '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                         THEN CAST(try_strptime(CASE source WHEN 'cli' THEN cli_date ELSE manual_date END, '%Y-%m-%d') AS DATE)
                    END
           END AS report_date
    FROM src
)
"""

RESOLVE_REPORT_DATES_SQL = RESOLVED_RUNS_CTES_SQL + f"""
SELECT run_id, source, report_date, report_date - {WINDOW_DAYS - 1} AS window_start, report_date AS window_end,
       CASE WHEN report_date IS NULL THEN 'invalid_date' ELSE 'ok' END AS status
FROM resolved
"""

REPORT_RUN_HISTORY_SQL = RESOLVED_RUNS_CTES_SQL + """
SELECT report_date, COUNT(*) AS runs, MIN(requested_at) AS first_run_at, MAX(requested_at) AS last_run_at,
       arg_max(run_id, (requested_at, run_id)) AS current_run_id, list_sort(list(DISTINCT source)) AS sources
FROM resolved WHERE report_date IS NOT NULL GROUP BY report_date
"""
