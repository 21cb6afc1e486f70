"""Cleaning raw tab rows into rider-day facts, and the checks around it.

Row flow: ``tab_rows`` -> join the tab catalog (routing, field positions) ->
pick report cells by position -> parse DATE -> deduplicate on (mobile, ts)
keeping the first row in (workbook, tab, row) order, with its measures as numbers.

Deduplication is an aggregation, not a window: ``min(struct(order key,
payload))`` per (mobile, ts) is combined partially on the map side, so a key
that holds a large share of all rows (a shared pool account) never has to
sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.parsing import coerce_number, parse_date, read_number
from fleetpulse.functions.text import strip_ws
from fleetpulse.sources.tables import MEASURES
from fleetpulse.sources.tabs import REQUIRED_FIELDS, cell_at, loadable_rows, tab_catalog, without_copies

ORDER_KEY = ["workbook_id", "tab_ord", "row_ord", "tab_id"]
# What deduplication needs besides a row's key and date.
DEDUP_FIELDS = ["mobile", "workbook_id", "tab_ord"]


def parsed_rows(
    yard_tabs: DataFrame,
    tab_rows: DataFrame,
    distinct: bool = True,
    keep_bad_dates: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Loadable rows with ``ts`` and ``day`` parsed from DATE; rows that do not parse are dropped.

    ``keep_bad_dates`` keeps them with a null ``ts``. A filter on the parsed
    value is pushed below the projection by the optimizer and would evaluate
    the parser twice per row, so the clean path keeps bad dates through its
    aggregation and drops the one null-``ts`` group per rider afterwards.
    ``columns`` limits the result to these, the row's key and its date.
    """
    fields = None if columns is None else ["date_text", *columns]
    rows = loadable_rows(yard_tabs, tab_rows, distinct, columns=fields).withColumn("ts", parse_date(F.col("date_text")))
    if not keep_bad_dates:
        rows = rows.where(F.col("ts").isNotNull())
    return rows.withColumn("day", F.to_date("ts"))


def parse_dates(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """DATE of every loadable row as ``ts`` and ``day``; rows that do not parse are dropped."""
    return parsed_rows(yard_tabs, tab_rows, columns=[]).select("tab_id", "row_ord", "date_text", "ts", "day")


def coerce_measures(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """The eight measures of every loadable row as ``decimal(18,6)``; unreadable or absent is 0."""
    rows = loadable_rows(yard_tabs, tab_rows, columns=MEASURES)
    return rows.select("tab_id", "row_ord", *[coerce_number(F.col(m)).alias(m) for m in MEASURES])


def project_columns(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Allow-listed report fields of every loadable row, as raw text (null when the tab lacks one)."""
    return loadable_rows(yard_tabs, tab_rows, columns=["date_text", "city", "mobile", *MEASURES])


def coerced_rows(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Every loadable row with a readable date as it arrived, export copies included, with its measures as numbers."""
    rows = parsed_rows(yard_tabs, tab_rows, distinct=False)
    return rows.withColumns({m: coerce_number(F.col(m)) for m in MEASURES})


def first_rows(rows: DataFrame, payload: list[str], keys: Sequence[str] = ("mobile", "ts")) -> DataFrame:
    """The first row per key (default (mobile, ts)) in (workbook, tab, row) order, with ``copies``.

    ``min`` over a struct led by the order key picks the first row and is
    combined partially before the shuffle.
    """
    first = F.min(F.struct(*ORDER_KEY, *payload)).alias("first")
    out = rows.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("copies"))
    return out.select(*keys, "copies", *[F.col(f"first.{c}").alias(c) for c in [*ORDER_KEY, *payload]])


def dedup_rider_day(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """One row per (mobile, ts): the first by workbook, tab and row order, and how many rows shared it."""
    return first_rows(parsed_rows(yard_tabs, tab_rows, columns=DEDUP_FIELDS), []).select("tab_id", "row_ord", "mobile", "ts", "copies")


def facts_from_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate parsed rows and type them as rider-day facts (with lineage columns).

    Rows whose date did not parse (null ``ts``) are dropped after the
    aggregation. Measures travel as numbers, which take half the space of text.
    """
    numbers = rows.withColumns({m: coerce_number(F.col(m)) for m in MEASURES})
    winners = first_rows(numbers, ["city", *MEASURES]).where(F.col("ts").isNotNull())
    return winners.select(
        "ts",
        F.to_date("ts").alias("day"),
        "city",
        "mobile",
        *MEASURES,
        *ORDER_KEY,
    )


FACT_OUTPUT = ["ts", "day", "city", "mobile", *MEASURES]


def clean_rider_days_with_lineage(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Clean facts plus the (workbook_id, tab_ord, row_ord, tab_id) of the row each came from."""
    # Export copies share every column, so ``min`` keeps one of them: no
    # separate distinct pass over the rows is needed here.
    return facts_from_rows(parsed_rows(yard_tabs, tab_rows, distinct=False, keep_bad_dates=True))


def clean_rider_days(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Typed rider-day facts, one per (mobile, ts), from the raw workbook export."""
    return clean_rider_days_with_lineage(yard_tabs, tab_rows).select(*FACT_OUTPUT)


REASONS = ("unrouted_tab", "missing_column", "bad_date", "duplicate")


def quarantine_bad_rows(yard_tabs: DataFrame, tab_rows: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Every distinct tab row that does not become a fact, with the first reason that applies.

    Rows are tagged once; winners are found on narrow key columns, and the
    full ``cells`` travel only with rejected and losing rows. ``winners``
    ((tab_id, row_ord) of the kept rows, e.g. read from written facts) saves
    recomputing the deduplication.
    """
    cat = tab_catalog(yard_tabs).select("tab_id", "workbook_id", "tab_ord", "city", "loadable", "p_date_text", "p_mobile")
    rows = tab_rows.select("tab_id", "row_ord", "cells")
    tagged = rows.join(cat, "tab_id", "left").select(
        "tab_id",
        "row_ord",
        "cells",
        "workbook_id",
        "tab_ord",
        "city",
        "loadable",
        F.when(F.col("loadable"), parse_date(cell_at("p_date_text"))).alias("ts"),
        cell_at("p_mobile").alias("mobile"),
    )
    reason = (
        F.when(F.col("city").isNull(), F.lit("unrouted_tab"))
        .when(~F.col("loadable"), F.lit("missing_column"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
    )
    tagged = tagged.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("tab_id", "row_ord", "reason", "cells").distinct()
    candidates = tagged.where(F.col("reason").isNull())
    if winners is None:
        winners = first_rows(candidates.select("mobile", "ts", *ORDER_KEY), [])
    winners = winners.select("tab_id", "row_ord")
    losers = (
        candidates.select("tab_id", "row_ord", "cells")
        .join(winners, ["tab_id", "row_ord"], "left_anti")
        .distinct()
        .select("tab_id", "row_ord", F.lit("duplicate").alias("reason"), "cells")
    )
    return rejected.unionByName(losers)


def duplicate_conflicts(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Every (mobile, ts) entered more than once: the kept row, copies, cities and whether values differ."""
    rows = parsed_rows(yard_tabs, tab_rows, distinct=False, keep_bad_dates=True, columns=["mobile", *MEASURES])
    # All measures as one short text, which is equal if all numbers are.
    values = F.concat_ws(" ", *[F.rtrim(coerce_number(F.col(m)).cast("string"), F.lit("0")) for m in MEASURES])
    # Finding export copies holds the rows in memory, so what is the same for a whole tab joins them only afterwards.
    once = rows.select("tab_id", "row_ord", "mobile", "ts", values.alias("values")).distinct()
    tabs = tab_catalog(yard_tabs).where("loadable").select("tab_id", "workbook_id", "tab_ord", "city").distinct()
    out = once.join(tabs, "tab_id").groupBy("mobile", "ts").agg(
        F.min(F.struct(*ORDER_KEY)).alias("first"),
        F.count("ts").alias("copies"),  # none for dates that did not parse
        F.array_sort(F.collect_set("city")).alias("cities"),
        (F.min("values") != F.max("values")).alias("conflicting"),
    )
    return out.where(F.col("copies") >= 2).select(
        "mobile",
        "ts",
        F.col("first.tab_id").alias("kept_tab_id"),
        F.col("first.row_ord").alias("kept_row_ord"),
        "copies",
        "cities",
        "conflicting",
    )


def load_audit(yard_tabs: DataFrame, tab_rows: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Rows loaded (DATE parses) and rows kept after cleaning, per loadable tab and in total.

    ``winners`` (rows with ``tab_id`` of the kept facts, e.g. written facts
    with lineage) saves recomputing the deduplication.
    """
    tabs = tab_catalog(yard_tabs).where("loadable").select("tab_id", "title", "city")
    parsed = parsed_rows(yard_tabs, tab_rows, columns=DEDUP_FIELDS)
    loaded = parsed.groupBy("tab_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    # Without given winners, take them from the same distinct rows as
    # ``loaded``: both branches then share one scan and shuffle.
    kept = first_rows(parsed, []) if winners is None else winners
    clean = kept.groupBy("tab_id").agg(F.count(F.lit(1)).alias("rows_clean"))
    per_tab = tabs.join(loaded, "tab_id", "left").join(clean, "tab_id", "left").fillna({"rows_loaded": 0, "rows_clean": 0})
    # One aggregate yields the per-tab rows and the total row (grouping set ``()``). The row without a tab makes
    # sure that there is a total even if no tab is loadable.
    columns = {"tab_id": "bigint", "title": "string", "city": "string", "rows_loaded": "bigint", "rows_clean": "bigint"}
    nothing = tab_rows.sparkSession.range(1).select(*(F.lit(None).cast(kind).alias(name) for name, kind in columns.items()))
    rolled = per_tab.select(*columns).union(nothing).rollup("tab_id").agg(
        F.first("title").alias("title"),
        F.first("city").alias("city"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("rows_clean").cast("bigint").alias("rows_clean"),
        F.grouping("tab_id").alias("g"),
    )
    is_total = F.col("g") == 1
    return rolled.where(is_total | F.col("tab_id").isNotNull()).select(
        "tab_id",
        F.when(~is_total, F.col("title")).alias("title"),
        F.when(~is_total, F.col("city")).alias("city"),
        is_total.alias("is_total"),
        F.coalesce(F.col("rows_loaded"), F.lit(0).cast("bigint")).alias("rows_loaded"),
        F.coalesce(F.col("rows_clean"), F.lit(0).cast("bigint")).alias("rows_clean"),
    )


def arrival_delay_profile(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """How late rows reach the export, per activity day and city."""
    rows = parsed_rows(yard_tabs, tab_rows, columns=["city", "synced_at"])
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    # Both are local times: their plain difference does not depend on the session's time zone.
    delay = F.col("synced_at").cast("timestamp_ntz") - day_end
    days, hours, minutes, seconds = (F.extract(F.lit(part), delay) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    delay_us = (((days.cast("bigint") * 24 + hours) * 60 + minutes) * 60_000_000 + seconds * 1_000_000).cast("bigint")
    hour_us = 3_600_000_000
    return rows.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us < F.lit(24 * hour_us), True)).alias("rows_next_day"),
        F.count(F.when(delay_us >= F.lit(7 * 24 * hour_us), True)).alias("rows_after_week"),
        (F.max(delay_us) / F.lit(float(hour_us))).alias("max_delay_hours"),
    )


def unreadable_measures(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Per loadable tab and measure in its header: cells with text, and those of them that silently count as 0.

    A written zero is readable; ``-``, ``nan`` and ``1,200`` are not. ``first_row_ord`` leads to the first cell to correct.
    Tabs without rows and measures without faults are listed too.
    """
    bits = {m: F.lit(1 << k) for k, m in enumerate(MEASURES)}

    def flags(fault) -> Column:
        """The measures with this fault, as the bits of one number."""
        return sum((F.when(fault(F.col(m)), bit).otherwise(0) for m, bit in bits.items()), F.lit(0))

    def filled(cell: Column) -> Column:
        return F.coalesce(strip_ws(cell), F.lit("")) != ""

    cells = loadable_rows(yard_tabs, tab_rows, distinct=False, columns=MEASURES)
    # Rows delivered twice are found on two numbers instead of all their cells.
    rows = cells.select("tab_id", "row_ord", flags(filled).alias("filled"), flags(lambda c: filled(c) & read_number(c).isNull()).alias("unreadable")).distinct()
    has = {m: {name: F.col(name).bitwiseAND(bit) != 0 for name in ("filled", "unreadable")} for m, bit in bits.items()}
    counts = rows.groupBy("tab_id").agg(
        *(
            F.struct(
                F.count(F.when(has[m]["filled"], 1)).alias("filled"),
                F.count(F.when(has[m]["unreadable"], 1)).alias("unreadable"),
                F.min(F.when(has[m]["unreadable"], F.col("row_ord"))).alias("first_row_ord"),
            ).alias(m)
            for m in MEASURES
        )
    )
    tabs = tab_catalog(yard_tabs).where("loadable").join(counts, "tab_id", "left")
    listed = F.array(*(F.struct(F.lit(m).alias("measure"), (F.col(f"p_{m}") > 0).alias("present"), F.col(m).alias("found")) for m in MEASURES))
    return tabs.select("tab_id", "title", F.inline(listed)).where("present").select(
        "tab_id",
        "title",
        "measure",
        F.coalesce("found.filled", F.lit(0)).cast("bigint").alias("filled"),
        F.coalesce("found.unreadable", F.lit(0)).cast("bigint").alias("unreadable"),
        "found.first_row_ord",
    )


def header_layouts(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Distinct repaired header layouts with their tab, routed-tab and row counts."""
    cat = tab_catalog(yard_tabs).where(F.size("names") > 0).select("tab_id", "names", "city")
    rows = tab_rows.select("tab_id", "row_ord").distinct().groupBy("tab_id").agg(F.count(F.lit(1)).alias("rows"))
    has_required = None
    for name in REQUIRED_FIELDS:
        c = F.array_contains("layout", name)
        has_required = c if has_required is None else (has_required & c)
    return (
        cat.join(rows, "tab_id", "left")
        .groupBy(F.col("names").alias("layout"))
        .agg(
            F.count(F.lit(1)).alias("tabs"),
            F.count("city").alias("routed_tabs"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
        .withColumn("has_required", has_required)
    )


def validate_tab_headers(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Pre-load check of every tab: routing, repaired names, missing required fields, rows and status."""
    cat = tab_catalog(yard_tabs)
    rows = tab_rows.select("tab_id", "row_ord").distinct().groupBy("tab_id").agg(F.count(F.lit(1)).alias("rows"))
    missing = F.filter(F.array(*[F.lit(n) for n in REQUIRED_FIELDS]), lambda x: ~F.array_contains(F.col("names"), x))
    has_keys = F.array_contains("names", "DATE") & F.array_contains("names", "Mobile")
    status = (
        F.when(F.col("city").isNull() | (F.size("names") == 0), F.lit("skipped"))
        .when(~has_keys, F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    return (
        cat.join(rows, "tab_id", "left")
        .fillna({"rows": 0})
        .select("tab_id", "title", "city", "names", missing.alias("missing"), "rows", status.alias("status"))
    )


def scan_tabs(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Every tab row as (position, header, cell) triples under its raw header, with lineage."""
    tabs = yard_tabs.where(F.size("header") > 0).select("tab_id", "workbook_id", "tab_ord", "title", "header")
    rows = without_copies(tab_rows.select("tab_id", "row_ord", "cells"))
    joined = rows.join(tabs, "tab_id")
    return joined.select(
        "tab_id",
        "workbook_id",
        "tab_ord",
        "title",
        "row_ord",
        F.posexplode("header").alias("position", "header"),
        "cells",
    ).select(
        "tab_id",
        "workbook_id",
        "tab_ord",
        "title",
        "row_ord",
        F.col("position").cast("int").alias("position"),
        "header",
        F.coalesce(F.try_element_at(F.col("cells"), F.col("position") + 1), F.lit("")).alias("cell"),
    )


def union_tabs(yard_tabs: DataFrame, tab_rows: DataFrame) -> DataFrame:
    """Rows of all loadable tabs with a name -> cell map, aligned by repaired column name."""
    cat = tab_catalog(yard_tabs).where("loadable").select("tab_id", "names")
    columns = ["workbook_id", "tab_ord", "title", "city", "synced_at", "cells"]
    loadable = loadable_rows(yard_tabs, tab_rows, distinct=False, keep_cells=True, columns=columns)
    rows = without_copies(loadable).join(cat, "tab_id")
    cells = F.transform(
        F.col("names"), lambda n, i: F.coalesce(F.try_element_at(F.col("cells"), i + 1), F.lit(""))
    )
    return rows.select(
        "tab_id",
        "workbook_id",
        "tab_ord",
        "row_ord",
        "title",
        "city",
        "synced_at",
        F.map_from_arrays(F.col("names"), cells).alias("fields"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views ``yard_tabs`` and ``tab_rows``).
# ---------------------------------------------------------------------------

SCAN_TABS_SQL = """
WITH rows AS (SELECT DISTINCT tab_id, row_ord, cells FROM tab_rows),
positions AS (
    SELECT tab_id, workbook_id, tab_ord, title, unnest(header) AS header, unnest(range(1, len(header) + 1)) AS pos
    FROM yard_tabs WHERE len(header) > 0
)
SELECT p.tab_id, p.workbook_id, p.tab_ord, p.title, r.row_ord, CAST(p.pos - 1 AS INTEGER) AS position, p.header,
       COALESCE(r.cells[p.pos], '') AS cell
FROM rows r JOIN positions p ON p.tab_id = r.tab_id
"""
