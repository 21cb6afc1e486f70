"""Questions about single riders: who moves earnings, who misses orders, who may stop, and who shares an account.

One account can hold a large share of all rows, so rows are always summed per rider and day before anything is sorted
or compared; that sum is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.rounding import trunc_long
from fleetpulse.operators.diagnosis import MISSED_CUT_SHARE
from fleetpulse.operators.kpis import FLEET_SCOPE, day_spine
from fleetpulse.operators.trends import WINDOW_DAYS
from fleetpulse.storage import staged


def _m(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


# -- earnings changes -------------------------------------------------------------
def earnings_change_sources(facts: DataFrame) -> DataFrame:
    """Each day's change in earnings, split by what riders did: fleet (scope ``all``) and cities.

    A rider is active on days with positive ``gmv`` and, from the day before to the report date, has ``started``,
    ``stopped``, ``continued`` or stayed ``idle`` (rows, but no earnings on either day). The groups of a scope add up to
    its whole change. Riders are judged per scope: who moves to another city stops in one, starts in the other and
    continues for the fleet.
    """
    per_day = facts.groupBy("day", "city", "mobile").agg(F.sum(_m("gmv")).alias("gmv"), F.coalesce(F.bool_or(F.col("gmv") > 0), F.lit(False)).alias("active"))

    def side(date: Column, change: Column, now: Column, before: Column) -> Column:
        return F.struct(date.alias("report_date"), change.alias("change"), now.alias("now"), before.alias("before"))

    # A day counts for its own report date and against the next one.
    idle = F.lit(False)
    sides = F.array(side(F.col("day"), F.col("gmv"), F.col("active"), idle), side(F.date_add("day", 1), -F.col("gmv"), idle, F.col("active")))
    # Dealt by rider, the sums per city and for the fleet need no further shuffle.
    both = per_day.repartition("mobile").select("city", "mobile", F.inline(sides)).join(day_spine(facts, "report_date"), "report_date", "left_semi")

    def grouped(rows: DataFrame, scope: Column, is_total: bool, keys: list[str]) -> DataFrame:
        riders = rows.groupBy("report_date", *keys, "mobile").agg(F.sum("change").alias("change"), F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
        group = (
            F.when(F.col("now") & F.col("before"), "continued").when(F.col("now"), "started").when(F.col("before"), "stopped").otherwise("idle")
        )
        return riders.groupBy("report_date", scope.alias("scope"), F.lit(is_total).alias("is_total"), group.alias("rider_group")).agg(
            F.count(F.lit(1)).alias("riders"), F.sum("change").cast("decimal(28,6)").alias("earnings_change")
        )

    return grouped(both, F.lit(FLEET_SCOPE), True, []).unionByName(grouped(both, F.col("city"), False, ["city"]))


# -- missed orders ------------------------------------------------------------------
def missed_order_riders(facts: DataFrame) -> DataFrame:
    """The riders with the most missed orders of each city and day, as many as the advised cut takes.

    The cut is a tenth of the city's missed orders, at least one. Riders are listed by missed orders (accepted less
    completed), then by phone number, up to the one with whom the cut is reached.

    Riders are sorted in ranges over many tasks; the sums of earlier ranges give each one its starting point, so a
    city-day may have any number of riders.
    """
    keys = ["report_date", "city"]
    riders = facts.groupBy(F.col("day").alias("report_date"), "city", "mobile").agg(F.sum(_m("accepted_pings") - _m("net_orders")).cast("decimal(28,6)").alias("missed"))
    riders = riders.withColumn("order", -F.col("missed"))
    # Written out, so that a repeated task cannot deal the ranges anew.
    ranges = staged(riders.repartitionByRange(*keys, "order", "mobile").withColumn("range", F.spark_partition_id()), "missed_orders")

    parts = ranges.groupBy(*keys, "range").agg(F.sum("missed").alias("all"), F.sum(F.when(F.col("missed") > 0, F.col("missed"))).alias("sum"), F.count(F.when(F.col("missed") > 0, 1)).alias("n"))
    city_day, earlier = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.greatest(trunc_long(trunc_long(F.sum("all").over(city_day)) * F.lit(MISSED_CUT_SHARE)), F.lit(1).cast("bigint"))
    starts = parts.select(
        *keys,
        "range",
        F.when(F.sum("all").over(city_day) >= 1, cut).alias("orders_to_cut"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
    ).where("sum_before < orders_to_cut")

    within = Window.partitionBy(*keys, "range").orderBy("order", "mobile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.where("missed > 0").join(starts, [*keys, "range"]).select(
        *keys,
        (F.col("n_before") + F.count(F.lit(1)).over(within)).cast("int").alias("position"),
        "mobile",
        "missed",
        "orders_to_cut",
        (F.col("sum_before") + F.sum("missed").over(within) - F.col("missed")).alias("reached"),
    )
    return ranked.where("reached < orders_to_cut").drop("reached")


# -- riders about to stop -----------------------------------------------------------
# Days of activity that an estimate looks back on; a rider's days are kept as the bits of one number.
HISTORY_DAYS = 28
# Riders that an estimate for a few riders borrows from the next wider group.
PRIOR_RIDERS = 20


def rider_stop_risk(facts: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """How likely each rider active in the last ``n`` days is to be active on none of the next ``n``.

    Riders with the same days since they last worked and the same number of days worked, in the last ``n`` and in
    the last 28 days, get the same risk: the share of such riders ``n`` days earlier who have stopped since. Shares of few riders lean on
    those of wider groups. Estimates are made for the last day of the facts and, to judge them by what came after, for
    ``n`` days before it (``stopped`` is null for the former). Each draws on facts up to its own day only, and only the
    days that matter are read.
    """
    last = facts.agg(F.max("day")).first()[0]
    last = last or dt.date(1970, 1, 1)
    span = 2 * n + HISTORY_DAYS
    recent = facts.where((F.col("day") > F.lit(last - dt.timedelta(days=span))) & (F.col("gmv") > 0))
    days = recent.groupBy("mobile").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(F.lit(last), "day"))).alias("days"))

    def worked(first: Column, count: int) -> Column:
        """The days worked among ``count`` days, the latest of which lies ``first`` days back."""
        return F.call_function("shiftright", F.col("days"), first).bitwiseAND(F.lit((1 << count) - 1).cast("long"))

    ago = F.explode(F.array(*(F.lit(k * n) for k in range(3)))).alias("ago")
    known = days.select("mobile", "days", ago).select(
        "mobile",
        "ago",
        worked(F.col("ago"), n).alias("week"),
        F.bit_count(worked(F.col("ago"), HISTORY_DAYS)).alias("month_days"),
        F.when(F.col("ago") > 0, worked(F.greatest(F.col("ago") - n, F.lit(0)), n) == 0).alias("stopped"),
    )
    # The lowest bit of the week is its latest day.
    idle_days = F.bit_count((F.col("week") - 1).bitwiseAND(F.bitwise_not("week")))
    riders = known.where("week != 0").select("mobile", "ago", idle_days.alias("idle_days"), F.bit_count("week").alias("week_days"), "month_days", "stopped")

    levels = [["ago"], ["ago", "idle_days"], ["ago", "idle_days", "week_days"], ["ago", "idle_days", "week_days", "month_days"]]
    groups = riders.where("ago > 0").groupBy(*levels[-1]).agg(F.sum(F.col("stopped").cast("int")).alias("gone"), F.count(F.lit(1)).alias("all"))
    groups = groups.withColumn("ago", F.col("ago") - n)  # what was learnt then is used n days later
    rates = riders.where(F.col("ago") <= n).select(*levels[-1]).distinct()
    risk: Column = F.lit(0.5)
    for k, level in enumerate(levels):
        sums = groups.groupBy(*level).agg(F.sum("gone").alias(f"gone_{k}"), F.sum("all").alias(f"all_{k}"))
        rates = rates.join(sums, level, "left")
        prior = PRIOR_RIDERS if k else 1
        risk = (F.coalesce(f"gone_{k}", F.lit(0)) + prior * risk) / (F.coalesce(f"all_{k}", F.lit(0)) + prior)
    estimated = riders.where(F.col("ago") <= n).join(rates.select(*levels[-1], risk.alias("stop_risk")), levels[-1])
    return estimated.select(F.date_sub(F.lit(last), F.col("ago")).alias("as_of"), "mobile", F.col("stop_risk").cast("double").alias("stop_risk"), "stopped")


# -- active riders over any window ----------------------------------------------------
# 2 ** 14 registers estimate a count to within 1 % or so, in at most 16 KB.
SKETCH_SIZE = 14


def rider_records(facts: DataFrame) -> DataFrame:
    """One mergeable record of the active riders per ``day`` and ``city``; a city-day without any has an empty one."""
    active = F.when(F.col("gmv") > 0, F.col("mobile"))
    return facts.groupBy("day", "city").agg(F.hll_sketch_agg(active, SKETCH_SIZE).alias("riders"))


def add_rider_records(facts: DataFrame, path: str) -> None:
    """Append the records of these facts to the table at ``path``.

    A new day needs its own facts only. Records of the same day unite when they are read, so a day may come in parts,
    and adding facts twice, as after a failure, changes nothing.
    """
    rider_records(facts).write.mode("append").parquet(path)


def window_active_riders(records: DataFrame, windows: tuple[int, ...] = (WINDOW_DAYS, 28)) -> DataFrame:
    """Estimated number of different riders active in the ``n`` days up to each date, fleet and cities, for each ``n``.

    Works on the stored records alone. A rider active on several days or, for the fleet, in several cities counts once.
    """
    sizes = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    dated = records.select("day", "city", "riders", sizes).select(
        "city", "riders", "window_days", F.explode(F.sequence(F.col("day"), F.date_add("day", F.col("window_days") - 1))).alias("report_date")
    )
    by_city = dated.join(day_spine(records, "report_date"), "report_date", "left_semi").groupBy("report_date", "window_days", "city").agg(F.hll_union_agg("riders").alias("riders"))
    count = F.hll_sketch_estimate("riders").alias("active_riders_approx")
    cities = by_city.select("report_date", F.col("city").alias("scope"), F.lit(False).alias("is_total"), "window_days", count)
    fleet = by_city.groupBy("report_date", "window_days").agg(F.hll_union_agg("riders").alias("riders"))
    return cities.unionByName(fleet.select("report_date", F.lit(FLEET_SCOPE).alias("scope"), F.lit(True).alias("is_total"), "window_days", count))


# -- shared accounts ------------------------------------------------------------------
def shared_rider_accounts(facts: DataFrame) -> DataFrame:
    """Accounts with several shifts in progress at once, and how many people that takes at least.

    A shift lasts from its time for the hours logged, at most to the end of its day; rows without a time of day or
    without hours are none. One that starts when another ends does not overlap it. ``peak_at`` is the first moment at
    which most shifts are in progress.
    """
    midnight = F.date_trunc("day", "ts").cast("timestamp_ntz")
    shifts = facts.where((F.col("login_hrs") > 0) & (F.col("ts") != midnight))
    # Times of day in microseconds; a day has 86.4 thousand million of them.
    minutes = (F.hour("ts") * 60 + F.minute("ts")).cast("bigint")
    start = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col("ts")) * 1_000_000).cast("bigint")
    length = (F.col("login_hrs") * 3_600_000_000).cast("decimal(38,0)")
    end = F.least(start + length, F.lit(86_400_000_000)).cast("bigint")
    steps = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))
    # Shifts that start or end together are added up first, so that a busy account is a short list of moments.
    moments = shifts.select("day", "mobile", F.inline(steps)).groupBy("day", "mobile", "at").agg(F.sum("step").alias("step"), F.count(F.when(F.col("step") > 0, 1)).alias("starts"))
    so_far = Window.partitionBy("day", "mobile").orderBy("at")
    busy = moments.withColumn("people", F.sum("step").over(so_far))
    peak = F.max(F.struct("people", (-F.col("at")).alias("at")))
    found = busy.groupBy("day", "mobile").agg(F.sum("starts").alias("shifts"), peak.alias("peak")).where("peak.people >= 2")
    peak_at = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=(-F.col("peak.at") / F.lit(1_000_000)).cast("decimal(18,6)"))
    return found.select("day", "mobile", "shifts", F.col("peak.people").alias("people"), peak_at.alias("peak_at"))
