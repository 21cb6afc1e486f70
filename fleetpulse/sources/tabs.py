"""Worksheet tabs: routing by title, header repair, and the tab catalog.

An exported workbook arrives as two tables: ``yard_tabs`` (one row per tab,
with its title and the raw header cells) and ``tab_rows`` (one row per sheet
row, cells as text, ``cells[i]`` under ``header[i]``). Tabs differ in column
order and spelling, so instead of reading each tab with its own schema we
build a small *tab catalog* that records, per tab, the routed city and the
position of every report field in its repaired header. Sheet rows then pick
their cells by position with ``element_at`` after one join on ``tab_id``;
no per-row maps or Python run on the row side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.text import WHITESPACE, strip_ws

# Routing: a tab is an operations tab when its normalised title contains
# this marker; the first token found, in this order, names its city.
OPS_MARKER = "yard ops"
CITY_RULES: tuple[tuple[str, str], ...] = (
    ("blr", "bangalore"),
    ("chn", "chennai"),
    ("hyd", "hyderabad"),
)

# Report fields of a tab, as (output column, header name).
REPORT_FIELDS: tuple[tuple[str, str], ...] = (
    ("date_text", "DATE"),
    ("mobile", "Mobile"),
    ("gmv", "GMV"),
    ("rides", "Rides"),
    ("total_pings", "Total Pings"),
    ("accepted_pings", "Accepted Pings"),
    ("rider_busy_pings", "Rider Busy Pings"),
    ("rider_rejected", "Rider Rejected"),
    ("net_orders", "Net Orders"),
    ("login_hrs", "LoginHrs"),
)
# Fields a tab must have for its rows to load, and fields the KPIs need.
KEY_FIELDS = ("DATE", "Mobile")
REQUIRED_FIELDS = ("DATE", "Mobile", "GMV", "Accepted Pings", "Net Orders")


def normalise_title(title: Column) -> Column:
    """Lower-case, strip white space at both ends, delete newlines and no-break spaces."""
    return F.regexp_replace(strip_ws(F.lower(title)), "[\\n\\u00A0]", "")


def route_city(name: Column, rules: Sequence[tuple[str, str]] = CITY_RULES, marker: str = OPS_MARKER) -> Column:
    """City of a normalised title, or null when the tab is not routed."""
    city = None
    for token, target in rules:
        cond = name.contains(token)
        city = F.when(cond, F.lit(target)) if city is None else city.when(cond, F.lit(target))
    return F.when(name.contains(marker), city)


def route_sources(yard_tabs: DataFrame, rules: Sequence[tuple[str, str]] = CITY_RULES) -> DataFrame:
    """Operations tabs with their city; other tabs are dropped."""
    return (
        yard_tabs.select(
            "tab_id", "workbook_id", "tab_ord", "title", normalise_title(F.col("title")).alias("name")
        )
        .withColumn("city", route_city(F.col("name"), rules))
        .where(F.col("city").isNotNull())
    )


def _with_key(seen: Column, key: Column, value: Column) -> Column:
    """``seen`` with ``key`` set to ``value``."""
    return F.map_concat(F.map_filter(seen, lambda k, _: k != key), F.create_map(key, value))


def repaired_names(header: Column) -> Column:
    """Usable, unique column names for a header row, as a JVM-side expression.

    Cells are stripped; a blank cell becomes ``col_<position>``. A name equal
    (ignoring case) to an earlier one gets ``_1`` for its second occurrence,
    ``_2`` for its third, and a result that is still taken is suffixed again,
    the same way, until it is unique. ``seen`` counts occurrences per
    lower-cased name. Each retry yields a longer name that extends the first
    candidate, and only names already placed can block it, so the retry loop
    is bounded by the number of placed names sharing that prefix.
    """
    base = F.transform(
        header,
        lambda h, i: F.when(F.coalesce(strip_ws(h), F.lit("")) == "", F.concat(F.lit("col_"), i.cast("string"))).otherwise(
            strip_ws(h)
        ),
    )
    init = F.struct(
        F.array().cast("array<string>").alias("names"),
        F.create_map().cast("map<string,int>").alias("seen"),
    )

    def place(acc: Column, name: Column) -> Column:
        key = F.lower(name)
        count = F.coalesce(F.try_element_at(acc["seen"], key), F.lit(0))
        first = F.struct(
            F.when(count > 0, F.concat(name, F.lit("_"), count.cast("string"))).otherwise(name).alias("name"),
            _with_key(acc["seen"], key, count + 1).alias("seen"),
        )
        placed = F.transform(acc["names"], F.lower)

        def retry(st: Column, _: Column) -> Column:
            k = F.lower(st["name"])
            m = F.greatest(F.coalesce(F.try_element_at(st["seen"], k), F.lit(0)), F.lit(1))
            bumped = F.struct(
                F.concat(st["name"], F.lit("_"), m.cast("string")).alias("name"),
                _with_key(st["seen"], k, m + 1).alias("seen"),
            )
            return F.when(F.array_contains(placed, k), bumped).otherwise(st)

        # Every retry extends the first candidate, and only placed names that
        # start with it can block one, so that count bounds the retries.
        prefix = F.lower(first["name"])
        blockers = F.size(F.filter(placed, lambda p: p.startswith(prefix)))
        rounds = F.when(blockers > 0, F.sequence(F.lit(1), blockers)).otherwise(F.array().cast("array<int>"))
        final = F.aggregate(rounds, first, retry)
        return F.struct(F.array_append(acc["names"], final["name"]).alias("names"), final["seen"].alias("seen"))

    return F.aggregate(base, init, place, lambda acc: acc["names"])


def repair_headers(yard_tabs: DataFrame) -> DataFrame:
    """One row per (tab, header position) with the raw cell and its repaired name."""
    tabs = yard_tabs.where(F.size("header") > 0).select(
        "tab_id", "header", repaired_names(F.col("header")).alias("names")
    )
    return tabs.select(
        "tab_id",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("names").alias("name"))).alias("position", "hn"),
    ).select(
        "tab_id",
        F.col("position").cast("int").alias("position"),
        F.col("hn.raw").alias("raw"),
        F.col("hn.name").alias("name"),
    )


def tab_catalog(yard_tabs: DataFrame, rules: Sequence[tuple[str, str]] = CITY_RULES) -> DataFrame:
    """Per tab: routing, repaired names and the 1-based position of each report field.

    Positions are 0 when the repaired header lacks the field. ``loadable`` is
    true for a routed tab whose header has DATE and Mobile.
    """
    names = repaired_names(F.col("header"))
    cat = yard_tabs.select(
        "tab_id",
        "workbook_id",
        "tab_ord",
        "title",
        normalise_title(F.col("title")).alias("name"),
        names.alias("names"),
    ).withColumn("city", route_city(F.col("name"), rules))
    positions = [F.array_position("names", header).cast("int").alias(f"p_{col}") for col, header in REPORT_FIELDS]
    has_keys = F.array_contains("names", KEY_FIELDS[0]) & F.array_contains("names", KEY_FIELDS[1])
    return cat.select(
        "*",
        *positions,
        (F.col("city").isNotNull() & has_keys).alias("loadable"),
    )


def cell_at(pos_col: str, cells: str = "cells", missing_as_empty: bool = True) -> Column:
    """The cell at a 1-based header position; empty text past the row's end, null if the field is absent."""
    pos = F.col(pos_col)
    value = F.try_element_at(F.col(cells), pos)
    if missing_as_empty:
        value = F.coalesce(value, F.lit(""))
    return F.when(pos > 0, value)


def without_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with export copies (equal ``tab_id``, ``row_ord``, identical in every column) dropped.

    Which rows came more than once is found on these two numbers, and only those rows are compared whole. All others
    pass through without being held in memory, so a task needs little of it however wide its rows are.
    """
    key = ["tab_id", "row_ord"]
    again = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*[F.col(c).alias(f"again_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in key]
    again = again.hint("shuffle_hash")
    return rows.join(again, same, "left_anti").unionByName(rows.join(again, same, "left_semi").distinct())


def loadable_rows(
    yard_tabs: DataFrame,
    tab_rows: DataFrame,
    distinct: bool = True,
    keep_cells: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of routed tabs that have DATE and Mobile, with lineage and their report cells.

    Report cells are picked right after the (small, broadcast) catalog join,
    so later shuffles carry a few short fields instead of the whole row
    (``cells`` can hold remarks of thousands of characters); ``keep_cells``
    keeps the full row. ``distinct`` drops export copies (equal ``tab_id``,
    ``row_ord``, identical in every column). The clean job can skip it: its
    ``min`` keeps one of the copies anyway. ``columns`` are the only ones kept
    besides these two, so that no others are shuffled to find the copies.
    """
    cat = tab_catalog(yard_tabs).where("loadable")
    rows = tab_rows.select("tab_id", "row_ord", "cells", "synced_at")
    joined = rows.join(
        cat.select("tab_id", "workbook_id", "tab_ord", "title", "city", *[f"p_{c}" for c, _ in REPORT_FIELDS]),
        "tab_id",
    )
    fields = [cell_at(f"p_{c}").alias(c) for c, _ in REPORT_FIELDS]
    extra = ["cells"] if keep_cells else []
    out = joined.select("tab_id", "workbook_id", "tab_ord", "row_ord", "title", "city", "synced_at", *extra, *fields)
    if columns is not None:
        out = out.select("tab_id", "row_ord", *columns)
    # Export copies are identical in every column, so a plain distinct drops
    # them; unlike dropDuplicates on a key subset it is a hash aggregate whose
    # shape does not depend on which columns a consumer reads, so branches of
    # one query share its shuffle.
    return out.distinct() if distinct else out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view ``yard_tabs``).
# ---------------------------------------------------------------------------

ROUTE_SOURCES_SQL = """
WITH named AS (
    SELECT tab_id, workbook_id, tab_ord, title,
           replace(replace(trim(lower(title), '{ws}'), chr(10), ''), chr(160), '') AS name
    FROM yard_tabs
),
routed AS (
    SELECT *, CASE WHEN contains(name, '{marker}') THEN
                  CASE {rules} END
              END AS city
    FROM named
)
SELECT tab_id, workbook_id, tab_ord, title, name, city FROM routed WHERE city IS NOT NULL
""".format(
    ws=WHITESPACE.replace("'", "''"),
    marker=OPS_MARKER,
    rules=" ".join(f"WHEN contains(name, '{token}') THEN '{city}'" for token, city in CITY_RULES),
)
