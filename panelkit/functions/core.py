"""Null, division and period semantics of the metric table, as Spark columns.

Rules used throughout the library:

* a ratio is ``numerator / denominator * k`` and is null when the denominator
  is null or zero (Spark runs with ANSI mode, so division is always guarded);
* "sum ignoring nulls" is 0 when every input is null, "mean" is null then;
* financial quarters start in April: April-June is quarter 1 and January-March
  is quarter 4 of the previous financial year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator, denominator, k: float = 1.0) -> Column:
    """``numerator / denominator * k``; null when the denominator is null or 0."""
    n, d = _c(numerator), _c(denominator)
    return F.when(d != 0, n / d * F.lit(float(k)))


def sum_or_zero(col) -> Column:
    """Sum ignoring nulls; 0 when all inputs are null."""
    return F.coalesce(F.sum(_c(col)), F.lit(0.0))


def mean_or_null(col) -> Column:
    """Mean of the non-null inputs; null when there are none."""
    return F.avg(_c(col))


def sum_strict(col) -> Column:
    """Sum that is null as soon as one input is null."""
    c = _c(col)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def fin_quarter(month) -> Column:
    """Financial quarter of a calendar month (April-June = 1 ... January-March = 4)."""
    m = _c(month)
    return (F.floor(F.pmod(m + 8, F.lit(12)) / 3) + 1).cast("int")


def fin_year(year, month) -> Column:
    """Financial year of a calendar month: January-March belong to ``year - 1``."""
    return F.when(_c(month) <= 3, _c(year) - 1).otherwise(_c(year)).cast("int")


def month_from_abbrev(abbrev) -> Column:
    """Month number of a three-letter month name (any case); null when unknown."""
    lookup = F.create_map(*[x for i, a in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(a.lower()), F.lit(i + 1))])
    return lookup[F.lower(_c(abbrev))]


def is_region_code(org) -> Column:
    """Regional health bodies carry codes starting with ``Q``."""
    return _c(org).startswith("Q")
