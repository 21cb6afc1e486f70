"""Text expressions: white space, money, arrows, labels and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming cells and titles: the
# Unicode white space set (tab, line feed, vertical tab, form feed, carriage
# return, the separators U+001C-U+001F, space, next line U+0085, no-break
# space U+00A0, U+1680, U+2000-U+200A, line and paragraph separators
# U+2028-U+2029, U+202F, U+205F and U+3000).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

RUPEE = "₹"
UP_ARROW = "↑"
DOWN_ARROW = "↓"


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends (Unicode-aware, unlike plain ``trim``).

    ``btrim`` with a character set strips without a regular expression.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def grouped_int(col: Column) -> Column:
    """An integer with commas every three digits; the sign is kept."""
    return F.format_number(col.cast("bigint"), 0)


def money(col: Column) -> Column:
    """Rupee sign, then the integer with digit grouping, minus sign kept."""
    return F.concat(F.lit(RUPEE), grouped_int(col))


def money_abs(col: Column) -> Column:
    """Rupee sign and the absolute value rounded to an integer (ties to even)."""
    return F.concat(F.lit(RUPEE), grouped_int(F.rint(F.abs(col.cast("double")))))


def one_decimal_text(col: Column) -> Column:
    """One-decimal text of a double, rounding its exact binary value."""
    return F.call_function("format_number", col.cast("double"), F.lit("0.0"))


def arrow(up: Column) -> Column:
    return F.when(up, F.lit(UP_ARROW)).otherwise(F.lit(DOWN_ARROW))


def bold(col: Column) -> Column:
    return F.concat(F.lit("<strong>"), col, F.lit("</strong>"))


def compact_money(col: Column) -> Column:
    """Chart label: lakhs (``L``) from 100,000 up, else thousands (``K``), one decimal."""
    x = col.cast("double")
    return F.when(
        x >= F.lit(100000.0), F.concat(one_decimal_text(x / F.lit(100000.0)), F.lit("L"))
    ).otherwise(F.concat(one_decimal_text(x / F.lit(1000.0)), F.lit("K")))


def html_escape_keep_strong(col: Column) -> Column:
    """Escape ``& < > " '`` (ampersand first), then restore only ``<strong>`` tags."""
    escaped = col
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    escaped = F.replace(escaped, F.lit("&lt;strong&gt;"), F.lit("<strong>"))
    return F.replace(escaped, F.lit("&lt;/strong&gt;"), F.lit("</strong>"))


def city_label(scope: Column) -> Column:
    """``All Cities`` for the fleet scope, else each space-separated word capitalised."""
    return F.when(F.lower(scope) == F.lit("all"), F.lit("All Cities")).otherwise(F.initcap(scope))


def day_label(day: Column) -> Column:
    """Chart label such as ``Jan 05 (Fri)``."""
    return F.date_format(day, "MMM dd (EEE)")
