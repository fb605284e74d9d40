"""Column expressions shared by the operators and jobs."""

from panelkit.functions.core import (
    MONTH_ABBREVIATIONS,
    fin_quarter,
    fin_year,
    is_region_code,
    mean_or_null,
    month_from_abbrev,
    ratio,
    sum_or_zero,
    sum_strict,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "fin_quarter",
    "fin_year",
    "is_region_code",
    "mean_or_null",
    "month_from_abbrev",
    "ratio",
    "sum_or_zero",
    "sum_strict",
]
