"""Parsing of hand-typed worksheet cells: dates and numbers.

Both parsers are regex-guarded so that only the documented forms are read;
anything else is rejected rather than guessed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.text import strip_ws

# Accepted DATE forms: ISO yyyy-MM-dd, or month-first M/d/yyyy, each
# optionally followed by one space and a time H:mm:ss.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{1,2}):(\d{2}):(\d{2}))?$"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}):(\d{2}))?$"

# A number: optional sign, digits with at most one decimal point and at
# least one digit, optional exponent.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# The type of a measure. Values of 10^12 and above do not fit and read as 0.
MEASURE_TYPE = "decimal(18,6)"


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value``, computing ``value`` once.

    The optimizer may copy an expression into several places (a pushed-down
    filter, a join key, the projection); binding an expensive intermediate
    as a lambda variable keeps each copy to one evaluation of it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_date(cell: Column) -> Column:
    """Parse a DATE cell into ``timestamp_ntz``; null when it is not a real date/time.

    The two accepted shapes are checked with anchored patterns; the numbers
    are then taken with one ``regexp_extract_all`` and assembled with
    ``try_make_timestamp_ntz``, which rejects dates that do not exist
    (``2025-02-30``). Day-first text such as ``05/03/2025`` reads month first
    (3 May); ``13/02/2025`` has no month 13 and is rejected.
    """

    def from_text(text: Column) -> Column:
        iso = text.rlike(ISO_DATE)
        us = text.rlike(US_DATE)

        def from_digits(digits: Column) -> Column:
            def part(i: int) -> Column:
                return F.try_element_at(digits, F.lit(i)).cast("int")

            year = F.when(iso, part(1)).otherwise(part(3))
            month = F.when(iso, part(2)).otherwise(part(1))
            day = F.when(iso, part(3)).otherwise(part(2))
            hour, minute, second = (F.coalesce(part(i), F.lit(0)) for i in (4, 5, 6))
            valid = (hour <= 23) & (minute <= 59) & (second <= 59)
            return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")))

        return let(F.when(iso | us, F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)), from_digits)

    return let(strip_ws(cell), from_text)


def read_number(cell: Column) -> Column:
    """A measure cell as a decimal; null where it holds no number, or one that is too large.

    Most cells have no white space around their number, so they are tried as they are first: stripping costs more than
    reading. Plain expressions without lambda variables are compiled, which makes them several times faster.
    """
    text = strip_ws(cell)
    return F.when(cell.rlike(NUMBER), cell.try_cast(MEASURE_TYPE)).when(text.rlike(NUMBER), text.try_cast(MEASURE_TYPE))


def coerce_number(cell: Column) -> Column:
    """Read a measure cell as ``decimal(18,6)``; anything unreadable is 0.

    The value is rounded to 6 decimals, halves away from zero, and kept only
    when its size is below 10^12. A null cell (absent field) is 0 too.
    """
    return F.coalesce(read_number(cell), F.lit(0).cast(MEASURE_TYPE))


def coerce_numbers(cells: Sequence[Column]) -> Column:
    """Several measure cells as an array of :func:`coerce_number` values.

    One expression serves all of them. Written out per cell, the code of a projection gets so long that the JVM
    interprets it for every row instead of compiling it.
    """
    return F.transform(F.array(*cells), coerce_number)
