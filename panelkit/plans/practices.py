"""Jobs about general practices: their regional bodies and a national ranking of waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators.ranking import ranked, tile
from panelkit.operators.updates import lookup_join, update_rows
from panelkit.plans.appointments import PRACTICE_REGION_LOOKUP_SQL, mapped_sub_areas, practice_region_lookup
from panelkit.sources import appointments as appt
from panelkit.sources.tables import read_table

# Appointments booked more than two weeks ahead.
LONG_WAITS = ("2 to 3 weeks", "3 to 4 weeks", "over 4 weeks")
QUINTILES = 5


def register_bodies(registers: DataFrame, orgs: DataFrame) -> DataFrame:
    """Regional body of each practice in the latest financial year whose register rows lead to one.

    If that year names several, the one with most rows counts (exact repeats once), then the smallest code.
    """
    successors, parents = mapped_sub_areas(orgs)
    rows = (registers.filter(F.col("sub_area_code").isNotNull()).distinct()
            .groupBy("practice_code", "financial_year", F.col("sub_area_code").alias("sub_area")).agg(F.count(F.lit(1)).alias("n"))
            .join(successors, "sub_area", "left").withColumn("code", F.coalesce("successor", "sub_area")))
    bodies = lookup_join(rows, parents, ["code"], "inner").groupBy("practice_code", "financial_year", "org").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("practice_code").orderBy(F.desc("financial_year"), F.desc("n"), "org")
    return bodies.withColumn("__r", F.row_number().over(best)).filter("__r = 1").select("practice_code", F.col("org").alias("region_code"))


def complete_bodies(registers: DataFrame, orgs: DataFrame, appointment_bodies: DataFrame) -> DataFrame:
    """One regional body per practice of the registers: from the registers, else from ``appointment_bodies``."""
    practices = registers.select("practice_code", F.lit(None).cast("string").alias("region_code"), F.lit(None).cast("string").alias("source")).distinct()
    practices = update_rows(practices, register_bodies(registers, orgs).withColumn("source", F.lit("register")), ["practice_code"])
    gaps = practices.filter("region_code is null").select("practice_code")
    found = appointment_bodies.select("practice_code", "region_code", F.when(F.col("region_code").isNotNull(), "appointments").alias("source"))
    return update_rows(practices, found.join(gaps, "practice_code", "left_semi"), ["practice_code"])


def practice_body_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current regional body of every practice that has a disease register, and where it was found."""
    return complete_bodies(read_table(spark, tables_dir, "disease_registers"), read_table(spark, tables_dir, "org_records"),
                           practice_region_lookup(spark, tables_dir))


def long_wait_shares(extract: DataFrame) -> DataFrame:
    """Per year and practice: attended appointments (``denominator``) and the share of those booked over two weeks ahead."""
    rows = extract.filter(F.lower("status") == "attended").withColumn("wait_group", appt.wait_group()).filter("wait_group is not null")
    long = F.when(F.col("wait_group").isin(*LONG_WAITS), F.col("count")).otherwise(0)
    return (rows.groupBy("year", "practice_code").agg(F.coalesce(F.sum(long), F.lit(0)).alias("numerator"), F.sum("count").alias("denominator"))
            .filter("denominator <> 0").withColumn("value", ratio("numerator", "denominator", 100.0)))


def practice_wait_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National ranking of practices per year by their share of long waits, cut into quintiles; 1 holds the longest waits."""
    shares = long_wait_shares(appt.preferred_extract(read_table(spark, tables_dir, "appointment_counts")))
    return (ranked(spark, shares, [F.desc("value"), F.asc("practice_code")], ["year"])
            .select("year", "practice_code", "numerator", "denominator", "value", F.col("position").alias("rank"), tile(QUINTILES).alias("quintile")))


PRACTICE_BODY_COMPLETE_SQL = f"""
WITH succ AS (SELECT DISTINCT org_code AS sub_area, s.target AS successor FROM (SELECT org_code, unnest(succs) AS s FROM org_records)
              WHERE s['type'] = 'Successor' AND s.target IS NOT NULL),
par AS (SELECT org_code AS code, min(r.target) AS org FROM (SELECT org_code, unnest(rels) AS r FROM org_records)
        WHERE r.status = 'Active' AND r.rel_type = 'IS PART OF' GROUP BY ALL),
reg AS (SELECT practice_code, financial_year, org, count(*) AS n
        FROM (SELECT DISTINCT * FROM disease_registers) r LEFT JOIN succ ON succ.sub_area = r.sub_area_code
        JOIN par ON par.code = coalesce(successor, sub_area_code) WHERE org IS NOT NULL GROUP BY ALL),
best AS (SELECT practice_code, org FROM reg
         QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY financial_year DESC, n DESC, org) = 1),
seen AS ({PRACTICE_REGION_LOOKUP_SQL})
SELECT p.practice_code, coalesce(best.org, seen.region_code) AS region_code,
       CASE WHEN best.org IS NOT NULL THEN 'register' WHEN seen.region_code IS NOT NULL THEN 'appointments' END AS source
FROM (SELECT DISTINCT practice_code FROM disease_registers) p LEFT JOIN best USING (practice_code) LEFT JOIN seen USING (practice_code)
"""

PRACTICE_WAIT_RANKING_SQL = r"""
WITH x AS (SELECT *, 2000 + TRY_CAST(regexp_extract(source_file, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)_(\d{2})', 2) AS INTEGER) AS year,
                  regexp_extract(source_file, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)_(\d{2})') AS month,
                  contains(source_file, '/revised/') AS revised
           FROM appointment_counts WHERE NOT contains(source_file, 'Daily')),
used AS (SELECT * FROM x WHERE year IS NOT NULL QUALIFY revised OR NOT bool_or(revised) OVER (PARTITION BY month)),
shares AS (SELECT year, practice_code,
                  coalesce(sum(count_of_appointments) FILTER (time_between_book_and_appt IN ('15  to 21 Days', '22  to 28 Days', 'More than 28 Days')), 0) AS numerator,
                  sum(count_of_appointments) AS denominator
           FROM used
           WHERE lower(trim(coalesce(appt_status, appointment_status))) = 'attended'
             AND time_between_book_and_appt IN ('Same Day', '1 Day', '2 to 7 Days', '8  to 14 Days', '15  to 21 Days', '22  to 28 Days', 'More than 28 Days')
           GROUP BY ALL HAVING denominator <> 0)
SELECT CAST(year AS INTEGER) AS year, practice_code, CAST(numerator AS BIGINT) AS numerator, CAST(denominator AS BIGINT) AS denominator,
       100.0 * numerator / denominator AS value,
       row_number() OVER w AS rank, CAST(ntile(5) OVER w AS INTEGER) AS quintile
FROM shares WINDOW w AS (PARTITION BY year ORDER BY 100.0 * numerator / denominator DESC, practice_code)
"""
