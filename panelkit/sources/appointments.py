"""GP appointment extracts: drifting layouts read into one canonical table.

Extract files name their month as ``Mon_yy``; ``Daily_`` files repeat the
monthly content by day and are ignored; a month may be republished under a
``revised/`` folder, which then replaces the original.  Two layouts exist:
the newer one has ``sub_icb_location_code`` and ``appt_status``, the older
one ``ccg_code`` and ``appointment_status``; exactly one of each pair is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import month_from_abbrev

_MONTH_IN_NAME = r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)_(\d{2})"

# Columns of all published layouts.
EXTRACT_COLUMNS = ["practice_code", "sub_icb_location_code", "ccg_code", "icb_code", "appt_status", "appointment_status", "hcp_type", "appt_mode",
                   "time_between_book_and_appt", "count_of_appointments"]

# Booking-to-appointment bands as published, mapped to the weekly wait groups.
WAIT_GROUPS = {
    "Same Day": "0 to 1 weeks",
    "1 Day": "0 to 1 weeks",
    "2 to 7 Days": "0 to 1 weeks",
    "8  to 14 Days": "1 to 2 weeks",
    "15  to 21 Days": "2 to 3 weeks",
    "22  to 28 Days": "3 to 4 weeks",
    "More than 28 Days": "over 4 weeks",
}


def extract_files(raw: DataFrame) -> DataFrame:
    """One row per monthly extract file: source_file, year, month, revised, preferred.

    The month and the revised flag are parsed once per file name rather than
    once per row.  ``preferred`` marks the files to use: the revised file of a
    month that has one, otherwise the original; files whose name carries no
    month are never preferred.
    """
    files = raw.select("source_file").filter(~F.col("source_file").contains("Daily")).distinct()
    parsed = files.select(
        "source_file",
        (F.lit(2000) + F.regexp_extract("source_file", _MONTH_IN_NAME, 2).try_cast("int")).alias("year"),
        month_from_abbrev(F.regexp_extract("source_file", _MONTH_IN_NAME, 1)).cast("int").alias("month"),
        F.col("source_file").contains("/revised/").alias("revised"))
    revised = F.when(F.col("year").isNotNull() & F.col("month").isNotNull(), F.col("revised").cast("int"))
    # a condition on the month alone would be moved to the rows and parse the file name of each; this one stays with the files
    return parsed.withColumn("preferred", F.coalesce(revised == F.max(revised).over(Window.partitionBy("year", "month")), F.lit(False)))


def _with_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    # one row per published monthly file (a month and at most a revised copy):
    # a table bounded by the calendar, broadcast to the scan
    return raw.join(F.broadcast(files), "source_file")


def _canonical_columns(rows: DataFrame) -> DataFrame:
    status = F.trim(F.coalesce("appt_status", "appointment_status"))
    return rows.select(
        "source_file", "year", "month", "revised", "practice_code",
        F.coalesce("sub_icb_location_code", "ccg_code").alias("sub_area"),
        "icb_code",
        F.concat(F.upper(status.substr(F.lit(1), F.lit(1))),
                 F.lower(status.substr(F.lit(2), F.length(status)))).alias("status"),
        "hcp_type",
        "appt_mode",
        F.col("time_between_book_and_appt").alias("wait_band"),
        F.col("count_of_appointments").cast("long").alias("count"))


def canonical_extract(raw: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """One typed row per extract row of the monthly (non-daily) files.

    Columns: source_file, year, month, revised, practice_code, sub_area,
    icb_code, status, hcp_type, appt_mode, wait_band, count.  ``names`` lists
    the ``source_file`` of every file, where that is known without its rows.
    """
    files = extract_files(raw if names is None else names).drop("preferred")
    return _canonical_columns(_with_files(raw, files))


def preferred_extract(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Canonical rows of the files to use per month: the revised file when a month has one.

    ``files`` holds rows of ``extract_files``, where these are known already or only some months are wanted.
    """
    files = (extract_files(raw) if files is None else files).filter(F.col("preferred")).drop("preferred")
    return _canonical_columns(_with_files(raw, files))


def wait_group():
    """Weekly wait group of the published band; null for bands outside the groups."""
    pairs = [x for band, group in WAIT_GROUPS.items() for x in (F.lit(band), F.lit(group))]
    return F.create_map(*pairs)[F.col("wait_band")]
