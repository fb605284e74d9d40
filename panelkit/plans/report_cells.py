"""Annual regional metrics laid out as spreadsheet cells: one sheet per metric, bodies down, years across."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.plans.geography import BAND_POPULATION_SHARES_SQL, band_population_shares
from panelkit.plans.metric_table import population_parts
from panelkit.session import checkpoint_table
from panelkit.sources.tables import metric_values, read_table

HEADERS = ("Org Code", "Org Name")


def annual_regional_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``metric``, ``org``, ``year`` and mean ``value`` of the published annual rows and the populations by age band."""
    published = metric_values(spark, tables_dir).filter("frequency = 'annual' and org like 'Q%'").select("metric", "org", "year", "value")
    bands = population_parts(band_population_shares(spark, tables_dir), F.concat(F.lit("Proportion of population in age band ("), "band", F.lit(")")))
    bands = bands.filter("org like 'Q%'").select("metric", "org", "year", ratio("numerator", "denominator", 100.0).alias("value"))
    return published.unionByName(bands).groupBy("metric", "org", "year").agg(F.avg("value").alias("value"))


def sheet_cells(values: DataFrame, names: DataFrame) -> DataFrame:
    """Every cell of a sheet per metric: a header row with the years, then a row per body with its code, name and values.

    ``values`` has one row per ``metric``, ``org`` and ``year``; ``names`` maps ``org`` to ``name``. All positions of a
    sheet are there, so that bodies and years without any value are read back as well. A task numbers the bodies or years
    of one metric, never those of all.
    """
    per_sheet = Window.partitionBy("metric")
    years = values.select("metric", "year").distinct().withColumn("col", F.row_number().over(per_sheet.orderBy("year")) + len(HEADERS))
    bodies = values.select("metric", "org").distinct().withColumn("row", F.row_number().over(per_sheet.orderBy("org")) + 1).join(names, "org", "left")
    none, nothing = F.lit(None).cast("string"), F.lit(None).cast("double")
    cell = lambda row, col, text, number: F.struct(F.lit(row).cast("int").alias("row") if isinstance(row, int) else row.alias("row"),
                                                   F.lit(col).cast("int").alias("col") if isinstance(col, int) else col.alias("col"),
                                                   text.alias("character"), number.alias("numeric"))
    of = lambda df, *cells: df.select("metric", F.explode(F.array(*cells)).alias("c")).select("metric", "c.*")
    grid = bodies.select("metric", "org", "row").join(years, "metric").join(values, ["metric", "org", "year"], "left")
    cells = (of(years.select("metric").distinct(), *[cell(1, i + 1, F.lit(text), nothing) for i, text in enumerate(HEADERS)])
             .unionByName(of(years, cell(1, F.col("col"), none, F.col("year").cast("double"))))
             .unionByName(of(bodies, cell(F.col("row"), 1, F.col("org"), nothing), cell(F.col("row"), 2, F.col("name"), nothing)))
             .unionByName(grid.select("metric", "row", "col", none.alias("character"), F.col("value").alias("numeric"))))
    kind: Column = F.when(F.col("character").isNotNull(), "character").when(F.col("numeric").isNotNull(), "numeric").otherwise("blank")
    return cells.select(F.col("metric").alias("sheet"), "row", "col", kind.alias("data_type"), "character", "numeric", (kind == "blank").alias("is_blank"))


def metric_report_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sheets of all annual regional metrics, as cells."""
    names = read_table(spark, tables_dir, "org_records").groupBy(F.col("org_code").alias("org")).agg(F.min("name").alias("name"))
    return sheet_cells(checkpoint_table(annual_regional_values(spark, tables_dir), spark, "report-values"), names)


METRIC_REPORT_CELLS_SQL = f"""
WITH v AS (SELECT metric, org, year, avg(value) AS value FROM (
        SELECT metric, org, year, value FROM (SELECT DISTINCT * FROM metric_values) WHERE frequency = 'annual' AND org LIKE 'Q%'
        UNION ALL
        SELECT 'Proportion of population in age band (' || band || ')', icb_code, year,
               100.0 * population / nullif(sum(population) OVER (PARTITION BY year, icb_code), 0)
        FROM ({BAND_POPULATION_SHARES_SQL}) WHERE icb_code LIKE 'Q%') GROUP BY ALL),
y AS (SELECT metric, year, row_number() OVER (PARTITION BY metric ORDER BY year) + 2 AS col FROM (SELECT DISTINCT metric, year FROM v)),
o AS (SELECT metric, org, row_number() OVER (PARTITION BY metric ORDER BY org) + 1 AS row FROM (SELECT DISTINCT metric, org FROM v)),
cells AS (SELECT DISTINCT metric, 1 AS row, 1 AS col, 'Org Code' AS c, CAST(NULL AS DOUBLE) AS n FROM v
          UNION ALL SELECT DISTINCT metric, 1, 2, 'Org Name', NULL FROM v
          UNION ALL SELECT metric, 1, col, NULL, year FROM y
          UNION ALL SELECT metric, row, 1, org, NULL FROM o
          UNION ALL SELECT metric, row, 2, (SELECT min(name) FROM org_records r WHERE r.org_code = o.org), NULL FROM o
          UNION ALL SELECT o.metric, o.row, y.col, NULL, v.value FROM o JOIN y USING (metric) LEFT JOIN v ON v.metric = o.metric AND v.org = o.org AND v.year = y.year)
SELECT metric AS sheet, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col,
       CASE WHEN c IS NOT NULL THEN 'character' WHEN n IS NOT NULL THEN 'numeric' ELSE 'blank' END AS data_type, c AS "character", n AS "numeric", c IS NULL AND n IS NULL AS is_blank
FROM cells
"""
