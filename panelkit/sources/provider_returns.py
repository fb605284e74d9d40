"""Provider returns: raw long-form publications cleaned into typed rows.

Cleaning rules:

* provider = org code trimmed, upper-cased, a ``-`` suffix removed and cut to
  its first 4 characters, so that sites (provider + 2 digits) fold into their
  provider;
* period labels come in four layouts: ``2021-MAR``, ``01-03-2021`` and
  ``Mar 2021`` give a year and month, ``2021-03-15`` also a day; any other
  label sends the row to quarantine;
* values drop thousands commas; the suppression tokens below give null;
* per (dataset, provider, year, month, day, measure) only the rows with the
  greatest ``published_at`` survive (several with different values all do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import month_from_abbrev

# Tokens published in place of a number (suppressed or not available).
SUPPRESSED_TOKENS = [".", "*", "[c]", "N/A", ""]

CLEAN_COLUMNS = ["dataset", "provider", "year", "month", "day", "measure", "value", "published_at"]
KEY_COLUMNS = ["dataset", "provider", "year", "month", "day", "measure"]

_YEAR_MON = r"^(\d{4})-([A-Za-z]{3})$"
_DAY_MONTH_YEAR = r"^(\d{2})-(\d{2})-(\d{4})$"
_MON_YEAR = r"^([A-Za-z]{3}) (\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def provider_code(col: str = "org_code"):
    """Provider of an org code: trimmed, upper case, ``-`` suffix dropped, first 4 characters."""
    code = F.regexp_replace(F.upper(F.trim(F.col(col))), "-.*$", "")
    return F.substring(code, 1, 4)


def parse_period(col: str = "period_label"):
    """(year, month, day) struct parsed from a period label; all null when no layout matches."""
    label = F.trim(F.col(col))
    ym_year = F.regexp_extract(label, _YEAR_MON, 1).try_cast("int")
    ym_month = month_from_abbrev(F.regexp_extract(label, _YEAR_MON, 2))
    dmy = F.try_to_date(label, "dd-MM-yyyy")
    my_month = month_from_abbrev(F.regexp_extract(label, _MON_YEAR, 1))
    my_year = F.regexp_extract(label, _MON_YEAR, 2).try_cast("int")
    iso = F.try_to_date(label, "yyyy-MM-dd")
    year = (F.when(label.rlike(_YEAR_MON) & ym_month.isNotNull(), ym_year)
            .when(label.rlike(_DAY_MONTH_YEAR) & dmy.isNotNull(), F.year(dmy))
            .when(label.rlike(_MON_YEAR) & my_month.isNotNull(), my_year)
            .when(label.rlike(_ISO_DATE) & iso.isNotNull(), F.year(iso)))
    month = (F.when(label.rlike(_YEAR_MON) & ym_month.isNotNull(), ym_month)
             .when(label.rlike(_DAY_MONTH_YEAR) & dmy.isNotNull(), F.month(dmy))
             .when(label.rlike(_MON_YEAR) & my_month.isNotNull(), my_month)
             .when(label.rlike(_ISO_DATE) & iso.isNotNull(), F.month(iso)))
    day = F.when(label.rlike(_ISO_DATE) & iso.isNotNull(), F.dayofmonth(iso))
    return F.struct(year.cast("int").alias("year"), month.cast("int").alias("month"), day.cast("int").alias("day"))


def parse_value(col: str = "value_text"):
    """Numeric value of a published text: commas removed; suppression tokens and junk give null."""
    text = F.trim(F.col(col))
    return F.when(text.isin(*SUPPRESSED_TOKENS), F.lit(None).cast("double")).otherwise(
        F.regexp_replace(text, ",", "").try_cast("double"))


def parse_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (exact repeats once) with provider, parsed period and value attached."""
    return (raw.dropDuplicates()
            .withColumn("provider", provider_code())
            .withColumn("_p", parse_period())
            .withColumn("value", parse_value())
            .select("*", "_p.year", "_p.month", "_p.day").drop("_p"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a parsed period, quarantined raw rows whose period matches no layout)."""
    good = parsed.filter(F.col("year").isNotNull())
    bad = parsed.filter(F.col("year").isNull()).select(
        "dataset", "period_label", "org_code", "org_name", "measure", "value_text", "published_at")
    return good, bad


def keep_latest(rows: DataFrame) -> DataFrame:
    """Rows with the greatest ``published_at`` of their key (null day is its own key)."""
    latest = F.max("published_at").over(Window.partitionBy(*KEY_COLUMNS))
    return rows.withColumn("_latest", latest).filter(F.col("published_at") == F.col("_latest")).drop("_latest")


def clean_returns(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned latest rows, quarantine) of raw provider returns."""
    good, bad = split_parsed(parse_rows(raw))
    return keep_latest(good).select(*CLEAN_COLUMNS), bad
