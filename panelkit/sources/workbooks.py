"""Spreadsheet cell grids (one row per cell) turned into tidy rows.

A published bed workbook sheet carries title lines, a period date at row 2
column 2, then a table: the header row starts with ``Org Code`` in column 1,
the row above it names merged column blocks (only the first column of each
block is filled), and data rows follow with the org code and name in columns
1 and 2.  Headers are attached by joins and windows over the small header
rows; the data cells are joined on (workbook, sheet, row, col).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import sized_broadcast

SHEET = ["workbook", "sheet"]


def header_rows(cells: DataFrame, anchor: str = "Org Code") -> DataFrame:
    """(workbook, sheet, header_row): the first row whose column 1 reads ``anchor``."""
    return (cells.filter((F.col("col") == 1) & (F.col("character") == anchor))
            .groupBy(*SHEET).agg(F.min("row").alias("header_row")))


def column_headers(cells: DataFrame, headers: DataFrame, first_col: int = 3) -> DataFrame:
    """(workbook, sheet, col, block, header) of the kept table columns.

    ``header`` is the text in the header row; ``block`` the nearest non-blank
    text at or left of the column (from ``first_col``) in the row above.
    Columns whose header is blank, absent or '.' are dropped, as are the
    columns left of ``first_col``.
    """
    text = F.trim(F.col("character"))
    in_header = (cells.join(headers, SHEET)
                 .filter((F.col("row") == F.col("header_row")) & (F.col("col") >= first_col))
                 .select(*SHEET, "col", F.col("character").alias("header")))
    above = (cells.join(headers, SHEET)
             .filter((F.col("row") == F.col("header_row") - 1) & (F.col("col") >= first_col)
                     & F.col("character").isNotNull() & (text != ""))
             .select(*SHEET, "col", F.col("character").alias("block_here")))
    kept = in_header.filter(F.col("header").isNotNull() & (F.trim("header") != "") & (F.trim("header") != "."))
    # merged block labels fill rightwards: last non-blank label at or left of the column
    spots = (kept.select(*SHEET, "col", "header", F.lit(None).cast("string").alias("block_here"))
             .unionByName(above.select(*SHEET, "col", F.lit(None).cast("string").alias("header"), "block_here")))
    w = (Window.partitionBy(*SHEET).orderBy("col", F.col("header").isNotNull())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spots.withColumn("block", F.last("block_here", ignorenulls=True).over(w))
            .filter(F.col("header").isNotNull())
            .select(*SHEET, "col", "block", "header"))


def tidy_cells(cells: DataFrame) -> DataFrame:
    """One row per data row and kept column with its block and column headers.

    Columns: workbook, sheet, period, row, org, org_name, block, header, value.
    """
    headers = header_rows(cells)
    columns = sized_broadcast(column_headers(cells, headers))
    data_rows = (cells.join(sized_broadcast(headers), SHEET)
                 .filter((F.col("row") > F.col("header_row")) & (F.col("col") == 1)
                         & (F.col("data_type") == "character"))
                 .select(*SHEET, "row", F.col("character").alias("org")))
    names = cells.filter(F.col("col") == 2).select(*SHEET, "row", F.col("character").alias("org_name"))
    values = cells.select(*SHEET, "row", "col",
                          F.when(F.col("data_type") == "numeric", F.col("numeric")).alias("value"))
    period = (cells.filter((F.col("row") == 2) & (F.col("col") == 2) & F.col("date").isNotNull())
              .groupBy(*SHEET).agg(F.min("date").alias("period")))
    grid = data_rows.join(columns, SHEET)
    return (grid.join(names, [*SHEET, "row"], "left")
            .join(values, [*SHEET, "row", "col"], "left")
            .join(sized_broadcast(period), SHEET, "left")
            .select(*SHEET, "period", "row", "org", "org_name", "block", "header", "value"))
