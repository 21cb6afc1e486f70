"""Rounding expressions with exactly specified semantics.

Reported KPIs are rounded, and rounded values feed percentage changes that
feed strict rule thresholds, so every rounding mode here is chosen to match
a precise definition:

* ``r0``: nearest integer, ties to even, on a double.
* ``r1``: one decimal by scaling, ``r0(10 * x) / 10``.
* ``round1``: one decimal on the exact binary value of the double
  (a true tie goes to even), as Python's ``round(x, 1)`` does.
* ``trunc``: toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_double(col: Column) -> Column:
    return col.cast("double")


def r0(col: Column) -> Column:
    """Nearest integer as a double, ties to even."""
    return F.rint(_as_double(col))


def r0_long(col: Column) -> Column:
    """Nearest integer as a bigint, ties to even."""
    return F.rint(_as_double(col)).cast("bigint")


def r0_exact(col: Column) -> Column:
    """Nearest integer of an exact decimal, ties to even, as a bigint."""
    return F.bround(col, 0).cast("bigint")


def r1(col: Column) -> Column:
    """One decimal by scaling: ``rint(10 x) / 10``, with ``-0.0`` written as ``0.0``."""
    return F.rint(_as_double(col) * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


def round1(col: Column) -> Column:
    """One decimal on the exact binary value (Python ``round(x, 1)``).

    ``format_number`` with a pattern formats the exact value of the double
    with half-even rounding, so 0.15 (stored as 0.1499...) gives 0.1.
    Adding 0.0 turns ``-0.0`` into ``0.0``.
    """
    text = F.call_function("format_number", _as_double(col), F.lit("0.0"))
    return text.cast("double") + F.lit(0.0)


def trunc_long(col: Column) -> Column:
    """Truncate toward zero, as a bigint."""
    return col.cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in double, or 0.0 when the divisor is zero."""
    return F.coalesce(F.try_divide(_as_double(num), _as_double(den)), F.lit(0.0))


def pct_change(cur: Column, prev: Column) -> Column:
    """``round1((cur - prev) / prev * 100)``, or 0.0 when ``prev`` is 0 or missing."""
    prev_d = _as_double(prev)
    raw = (_as_double(cur) - prev_d) / prev_d * F.lit(100.0)
    return F.when(F.coalesce(prev_d, F.lit(0.0)) == 0.0, F.lit(0.0)).otherwise(round1(raw))
