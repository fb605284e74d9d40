"""Provider-return jobs: cleaned latest returns and the monthly metrics built on them."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators import timeframe
from panelkit.session import shared_dir
from panelkit.sources import org_records as orgrec
from panelkit.sources.provider_returns import clean_returns
from panelkit.sources.tables import read_table
from panelkit.streaming.provider_returns import run_latest_returns_stream

# Ambulance indicator roles: (indicator id, response category, role).  Each
# category pairs an incident count (denominator) with a total response time
# in seconds (numerator).
AMBULANCE_INDICATORS = [
    ("A8", "Category 1", "incident count"),
    ("A10", "Category 2", "incident count"),
    ("A11", "Category 3", "incident count"),
    ("A12", "Category 4", "incident count"),
    ("A24", "Category 1", "total time"),
    ("A30", "Category 2", "total time"),
    ("A33", "Category 3", "total time"),
    ("A36", "Category 4", "total time"),
]


def cleaned_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_returns(read_table(spark, tables_dir, "provider_returns"))[0]


def provider_returns_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned provider returns, latest publication winning; unparseable periods quarantined.

    Writes the cleaned rows and the quarantine table under the shared
    directory and returns the cleaned table as written.
    """
    clean, quarantine = clean_returns(read_table(spark, tables_dir, "provider_returns"))
    out = shared_dir(spark, "panelkit", "provider_returns_latest", uuid.uuid4().hex)
    clean.write.parquet(f"{out}/clean")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def emergency_4hr_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly percentage of emergency attendances seen within four hours, per provider."""
    rows = cleaned_returns(spark, tables_dir).filter(F.col("dataset") == "ae_attendances")
    agg = (rows.groupBy("provider", "year", "month")
           .agg(F.sum(F.when(F.col("measure") == "all_attendances", F.col("value"))).alias("denominator"),
                F.sum(F.when(F.col("measure") == "all_over_4hrs", F.col("value"))).alias("over")))
    return (agg.filter(F.col("denominator").isNotNull() & (F.col("denominator") != 0))
            .select(F.lit("Proportion of attendances seen within 4 hours").alias("metric"), "year", "month",
                    F.lit("monthly").alias("frequency"), F.col("provider").alias("org"),
                    (F.col("denominator") - F.col("over")).alias("numerator"), "denominator")
            .withColumn("value", ratio("numerator", "denominator", 100.0)))


def delayed_discharge_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of daily delayed-discharge counts as a percentage of patients ready to leave."""
    rows = cleaned_returns(spark, tables_dir).filter(F.col("dataset") == "discharge_delays")
    daily = (rows.groupBy("provider", "year", "month", "day")
             .agg(F.sum(F.when(F.col("measure") == "patients_delayed", F.col("value"))).alias("numerator"),
                  F.sum(F.when(F.col("measure") == "patients_ready", F.col("value"))).alias("denominator")))
    return (daily.groupBy(F.col("provider").alias("org"), "year", "month")
            .agg(F.avg("numerator").alias("numerator"), F.avg("denominator").alias("denominator"))
            .withColumn("value", ratio("numerator", "denominator", 100.0)))


def ambulance_response_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean ambulance response time in minutes per category, per provider and per region.

    Indicator values take numerator (total seconds, converted to minutes) and
    denominator (incident count) roles; months missing either role are
    dropped.  Provider rows are also summed to regional bodies, a provider
    related to several bodies counting equally towards each.
    """
    roles = spark.createDataFrame(AMBULANCE_INDICATORS, "measure string, category string, role string")
    rows = (cleaned_returns(spark, tables_dir).filter(F.col("dataset") == "ambulance_response")
            .join(F.broadcast(roles), "measure"))
    provider = (rows.groupBy("provider", "year", "month", "category")
                .agg(F.sum(F.when(F.col("role") == "total time", F.col("value"))).alias("seconds"),
                     F.sum(F.when(F.col("role") == "incident count", F.col("value"))).alias("denominator"))
                .filter(F.col("seconds").isNotNull() & F.col("denominator").isNotNull())
                .withColumn("numerator", F.col("seconds") / 60.0)
                .withColumn("metric", F.concat(F.lit("Mean ambulance response time - minutes ("),
                                               F.col("category"), F.lit(")"))))
    regions = orgrec.resolve_to_region(read_table(spark, tables_dir, "org_records")).filter(
        F.col("region_code").isNotNull())
    regions = regions.withColumn("_share", F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy("org_code")))
    regional = (provider.join(regions, provider.provider == regions.org_code)
                .groupBy("metric", "year", "month", F.col("region_code").alias("org"))
                .agg(F.sum(F.col("numerator") * F.col("_share")).alias("numerator"),
                     F.sum(F.col("denominator") * F.col("_share")).alias("denominator")))
    providers = provider.select("metric", "year", "month", F.col("provider").alias("org"), "numerator",
                                "denominator")
    return (providers.unionByName(regional)
            .withColumn("frequency", F.lit("monthly"))
            .withColumn("value", ratio("numerator", "denominator"))
            .select("metric", "year", "month", "frequency", "org", "numerator", "denominator", "value"))


CATEGORY_1_RESPONSE = "Mean ambulance response time - minutes (Category 1)"


def ambulance_response_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean response time to category 1 incidents per provider: monthly, quarterly and annual.

    The numerator is the total time in minutes, the denominator the number of incidents.
    """
    total = lambda measure: F.sum(F.when(F.col("measure") == measure, F.col("value")))
    monthly = (cleaned_returns(spark, tables_dir).filter(F.col("dataset") == "ambulance_response")
               .groupBy("year", "month", F.col("provider").alias("org")).agg((total("A24") / 60).alias("numerator"), total("A8").alias("denominator"))
               .filter("numerator is not null and denominator is not null").withColumn("metric", F.lit(CATEGORY_1_RESPONSE)))
    return timeframe.all_periods(monthly)


# SQL steps that clean the raw returns into the view `clean` (shared by the statements below).
CLEAN_CTE = r"""
d AS (SELECT DISTINCT * FROM provider_returns),
p AS (SELECT *, trim(period_label) AS lbl, trim(value_text) AS vt,
             substr(regexp_replace(upper(trim(org_code)), '-.*$', ''), 1, 4) AS provider FROM d),
q AS (SELECT *,
        CASE WHEN regexp_matches(lbl, '^(\d{4})-([A-Za-z]{3})$')
                  AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                    lower(regexp_extract(lbl, '^(\d{4})-([A-Za-z]{3})$', 2))) > 0
               THEN struct_pack(y := CAST(regexp_extract(lbl, '^(\d{4})-', 1) AS INTEGER),
                                m := list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                   lower(regexp_extract(lbl, '^(\d{4})-([A-Za-z]{3})$', 2))),
                                dd := CAST(NULL AS INTEGER))
             WHEN regexp_matches(lbl, '^(\d{2})-(\d{2})-(\d{4})$') AND try_strptime(lbl, '%d-%m-%Y') IS NOT NULL
               THEN struct_pack(y := year(try_strptime(lbl, '%d-%m-%Y')), m := month(try_strptime(lbl, '%d-%m-%Y')),
                                dd := CAST(NULL AS INTEGER))
             WHEN regexp_matches(lbl, '^([A-Za-z]{3}) (\d{4})$')
                  AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                    lower(regexp_extract(lbl, '^([A-Za-z]{3}) ', 1))) > 0
               THEN struct_pack(y := CAST(regexp_extract(lbl, ' (\d{4})$', 1) AS INTEGER),
                                m := list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                   lower(regexp_extract(lbl, '^([A-Za-z]{3}) ', 1))),
                                dd := CAST(NULL AS INTEGER))
             WHEN regexp_matches(lbl, '^(\d{4})-(\d{2})-(\d{2})$') AND try_strptime(lbl, '%Y-%m-%d') IS NOT NULL
               THEN struct_pack(y := year(try_strptime(lbl, '%Y-%m-%d')), m := month(try_strptime(lbl, '%Y-%m-%d')),
                                dd := day(try_strptime(lbl, '%Y-%m-%d')))
        END AS per,
        CASE WHEN vt IN ('.', '*', '[c]', 'N/A', '') THEN NULL
             ELSE TRY_CAST(replace(vt, ',', '') AS DOUBLE) END AS value
      FROM p),
g AS (SELECT dataset, provider, CAST(per.y AS INTEGER) AS year, CAST(per.m AS INTEGER) AS month,
             CAST(per.dd AS INTEGER) AS day, measure, value, published_at
      FROM q WHERE per IS NOT NULL),
clean AS (SELECT * FROM (SELECT *, max(published_at) OVER (PARTITION BY dataset, provider, year, month, day, measure) AS mx FROM g)
          WHERE published_at = mx)
"""

PROVIDER_RETURNS_LATEST_SQL = f"""
WITH {CLEAN_CTE}
SELECT dataset, provider, year, month, day, measure, value, published_at FROM clean
"""

EMERGENCY_4HR_WAITS_SQL = f"""
WITH {CLEAN_CTE},
a AS (SELECT provider, year, month,
             sum(CASE WHEN measure = 'all_attendances' THEN value END) AS denominator,
             sum(CASE WHEN measure = 'all_over_4hrs' THEN value END) AS over
      FROM clean WHERE dataset = 'ae_attendances' GROUP BY ALL)
SELECT 'Proportion of attendances seen within 4 hours' AS metric, year, month, 'monthly' AS frequency,
       provider AS org, denominator - over AS numerator, denominator,
       100.0 * (denominator - over) / denominator AS value
FROM a WHERE denominator IS NOT NULL AND denominator <> 0
"""

AMBULANCE_RESPONSE_ALL_PERIODS_SQL = f"""
WITH {CLEAN_CTE},
m AS (SELECT provider AS org, year, month, sum(value) FILTER (WHERE measure = 'A24') / 60 AS n, sum(value) FILTER (WHERE measure = 'A8') AS d
      FROM clean WHERE dataset = 'ambulance_response' GROUP BY ALL HAVING n IS NOT NULL AND d IS NOT NULL),
f AS (SELECT *, CASE WHEN month <= 3 THEN year - 1 ELSE year END AS fy, (month + 8) % 12 // 3 + 1 AS q FROM m),
quarters AS (SELECT org, fy AS year, q AS quarter, sum(n) AS n, sum(d) AS d, count(DISTINCT month) AS c FROM f GROUP BY org, fy, q
             QUALIFY max(c) OVER (PARTITION BY fy, q) = 3),
years AS (SELECT org, year, sum(n) AS n, sum(d) AS d, count(DISTINCT month) AS c FROM m GROUP BY org, year QUALIFY max(c) OVER (PARTITION BY year) = 12),
rows AS (SELECT year, NULL AS quarter, month, 'monthly' AS frequency, org, n, d FROM m
         UNION ALL SELECT year, quarter, NULL, 'quarterly', org, n, d FROM quarters
         UNION ALL SELECT year, NULL, NULL, 'annual', org, n, d FROM years)
SELECT '{CATEGORY_1_RESPONSE}' AS metric, year, quarter, month, frequency, org, n AS numerator, d AS denominator, n / nullif(d, 0) AS value FROM rows
"""

DELAYED_DISCHARGE_MONTHLY_SQL = f"""
WITH {CLEAN_CTE},
daily AS (SELECT provider, year, month, day,
                 sum(CASE WHEN measure = 'patients_delayed' THEN value END) AS numerator,
                 sum(CASE WHEN measure = 'patients_ready' THEN value END) AS denominator
          FROM clean WHERE dataset = 'discharge_delays' GROUP BY ALL),
m AS (SELECT provider AS org, year, month, avg(numerator) AS numerator, avg(denominator) AS denominator
      FROM daily GROUP BY ALL)
SELECT org, year, month, numerator, denominator, 100.0 * numerator / nullif(denominator, 0) AS value FROM m
"""


def provider_returns_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider returns cleaned by a restartable stream that upserts the latest rows per key.

    The stream's output and checkpoint live under the shared directory, keyed
    by the input folder, so a second run resumes from the checkpoint.
    """
    source = f"{tables_dir.rstrip('/')}/provider_returns.parquet"
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    out_dir = shared_dir(spark, "panelkit", "latest_returns", key)
    schema = spark.read.parquet(source).schema
    return run_latest_returns_stream(spark, source, out_dir, schema)
