"""Geography jobs: catchments, nearest providers, allocation, org resolution, populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import geography as geo
from panelkit.operators import recode
from panelkit.session import run_dir
from panelkit.sources import org_records as orgrec
from panelkit.sources.tables import metric_values, read_table


def catchment_proportions(spark: SparkSession, tables_dir: str, end_year: int = 2020) -> DataFrame:
    """Provider catchment shares per regional body and year, carried forward to ``end_year``."""
    return geo.catchment_proportions(read_table(spark, tables_dir, "catchment_shares"),
                                     read_table(spark, tables_dir, "area_lookup"), end_year)


def nearest_known_providers(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Nearest providers with catchment data for each located provider without it."""
    return geo.nearest_known_providers(read_table(spark, tables_dir, "org_points"),
                                       read_table(spark, tables_dir, "catchment_shares"), n)


def catchment_allocation(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """Provider metric rows moved to regional bodies through (imputed) catchment proportions."""
    rows = metric_values(spark, tables_dir).filter(F.col("org").startswith("R"))
    end_year = rows.agg(F.max("year")).first()[0]
    if end_year is None:
        end_year = 0
    props = geo.provider_proportions(read_table(spark, tables_dir, "catchment_shares"),
                                     read_table(spark, tables_dir, "area_lookup"),
                                     read_table(spark, tables_dir, "org_points"), end_year)
    return geo.apply_catchment(rows, props, k).select(
        "metric", "year", "quarter", "month", "frequency", "org", "numerator", "denominator", "value")


def ons_to_health_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric rows on statistical area codes recoded to regional bodies.

    Older codes are split over bodies by small-area population shares of the
    row's year; newer codes go to their body by the published code list, in
    which a code means the same body in every edition; regional rows pass
    through.
    """
    weights = recode.statistical_code_weights(read_table(spark, tables_dir, "area_populations"),
                                              read_table(spark, tables_dir, "area_lookup"))
    codes = read_table(spark, tables_dir, "body_codes").select(F.col("body_code").alias("code"), F.col("region_code").alias("icb_code"))
    return recode.recode_statistical_rows(metric_values(spark, tables_dir), weights, codes)


def district_population_split(spark: SparkSession, tables_dir: str, base_year: int = 2020) -> DataFrame:
    """Small-area populations by age band for the years after ``base_year``, from district totals.

    The summed populations per regional body, with each band's share, are
    written under the shared directory.
    """
    areas = geo.split_district_populations(read_table(spark, tables_dir, "area_populations"),
                                           read_table(spark, tables_dir, "area_lookup"), base_year)
    geo.regional_band_shares(areas).write.parquet(run_dir(spark, "district_population_regions"))
    return areas


def org_to_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every organisation code resolved to its current regional body."""
    return orgrec.resolve_to_region(read_table(spark, tables_dir, "org_records"))


def org_record_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisation records flattened into parent, successor and role edges."""
    return orgrec.record_edges(read_table(spark, tables_dir, "org_records"))


def band_population_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population of each regional body by ten-year age band and its share, per year."""
    return geo.band_populations(read_table(spark, tables_dir, "area_populations"),
                                read_table(spark, tables_dir, "area_lookup"))


def population_yoy_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year ratio of each regional body's total population."""
    return geo.population_yoy_ratio(read_table(spark, tables_dir, "area_populations"),
                                    read_table(spark, tables_dir, "area_lookup"))


def new_boundary_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population on new small-area codes from populations on old codes."""
    return geo.new_boundary_populations(read_table(spark, tables_dir, "area_populations"),
                                        read_table(spark, tables_dir, "area_lookup"))


def deprivation_quintile_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each regional body's population in each national deprivation quintile."""
    return geo.deprivation_quintile_shares(read_table(spark, tables_dir, "area_populations"),
                                           read_table(spark, tables_dir, "area_lookup"))


ONS_TO_HEALTH_CODES_SQL = """
WITH rows AS (SELECT metric, year, quarter, month, frequency, org, numerator, denominator, value
              FROM (SELECT DISTINCT * FROM metric_values)),
tuples AS (SELECT *, count(*) OVER (PARTITION BY year, area_code) AS n
           FROM (SELECT DISTINCT lookup_year AS year, lsoa11_code AS area_code, ccg_code, stp_code, icb_code
                 FROM area_lookup)),
area_pop AS (SELECT year, area_code, CAST(sum(coalesce(population, 0)) AS DOUBLE) AS population
             FROM area_populations WHERE area_code LIKE 'E01%' GROUP BY ALL),
per_code AS (SELECT t.year, t.icb_code, c.code, a.population / t.n AS population
             FROM area_pop a JOIN tuples t USING (year, area_code),
                  LATERAL (SELECT unnest(list_filter([t.ccg_code, t.stp_code], lambda x: x IS NOT NULL)) AS code) c),
weights AS (SELECT year AS weight_year, code AS org, icb_code, sum(population) AS population FROM per_code GROUP BY ALL),
shares AS (SELECT weight_year, org, icb_code,
                  CASE WHEN sum(population) OVER (PARTITION BY weight_year, org) <> 0
                       THEN population / sum(population) OVER (PARTITION BY weight_year, org) END AS share
           FROM weights),
bounds AS (SELECT min(weight_year) AS lo, max(weight_year) AS hi FROM weights),
earlier AS (SELECT r.*, greatest(least(r.year, b.hi), b.lo) AS weight_year
            FROM rows r, bounds b WHERE r.org LIKE 'E%' AND r.year < 2022),
scales AS (SELECT metric, pow(10.0, round(avg(log10(abs(value / (numerator / denominator)))))) AS k
           FROM rows WHERE numerator <> 0 AND denominator <> 0 AND value <> 0 AND value IS NOT NULL GROUP BY metric),
split AS (SELECT e.metric, e.year, e.quarter, e.month, e.frequency, s.icb_code AS org,
                 sum(e.numerator * s.share) AS numerator, sum(e.denominator * s.share) AS denominator,
                 sum(e.value * s.share) / sum(CASE WHEN e.value IS NOT NULL THEN s.share END) AS wv
          FROM earlier e JOIN shares s USING (weight_year, org) GROUP BY ALL)
SELECT * FROM rows WHERE org LIKE 'Q%'
UNION ALL SELECT * FROM rows WHERE org LIKE 'E%' AND year >= 2022
UNION ALL SELECT metric, year, quarter, month, frequency, org, numerator, denominator, value FROM earlier e
          WHERE NOT EXISTS (SELECT 1 FROM shares s WHERE s.weight_year = e.weight_year AND s.org = e.org)
UNION ALL SELECT sp.metric, year, quarter, month, frequency, org, numerator, denominator,
                 coalesce(CASE WHEN denominator <> 0 THEN numerator / denominator END * sc.k, wv) AS value
          FROM split sp LEFT JOIN scales sc ON sc.metric = sp.metric
"""

CATCHMENT_PROPORTIONS_SQL = """
WITH b AS (SELECT DISTINCT msoa_code, icb_code FROM area_lookup
           WHERE lookup_year = (SELECT max(lookup_year) FROM area_lookup)),
bn AS (SELECT msoa_code, icb_code, count(*) OVER (PARTITION BY msoa_code) AS n FROM b),
pb AS (SELECT s.catchment_year, s.provider_code, bn.icb_code, sum(s.patients / bn.n) AS patients
       FROM catchment_shares s JOIN bn USING (msoa_code) GROUP BY ALL),
props AS (SELECT *, patients / nullif(sum(patients) OVER (PARTITION BY catchment_year, provider_code), 0)
                 AS proportion FROM pb),
own AS (SELECT DISTINCT provider_code, catchment_year AS year FROM props),
firsts AS (SELECT provider_code, min(year) AS fy FROM own GROUP BY 1),
span AS (SELECT provider_code, CAST(unnest(range(fy, 2021)) AS INTEGER) AS year FROM firsts WHERE fy <= 2020),
filled AS (SELECT s.provider_code, s.year,
                  (SELECT max(o.year) FROM own o WHERE o.provider_code = s.provider_code AND o.year <= s.year)
                  AS source_year FROM span s)
SELECT f.year, f.provider_code, p.icb_code, f.source_year, p.proportion
FROM filled f JOIN props p ON p.provider_code = f.provider_code AND p.catchment_year = f.source_year
"""

_ORG_EDGES_CTE = """
regions AS (SELECT DISTINCT org_code AS region_code
            FROM (SELECT org_code, unnest(roles) AS r FROM org_records)
            WHERE r.primary_role AND r.id = 'RO261'),
succ AS (SELECT DISTINCT org_code, s.target AS successor
         FROM (SELECT org_code, unnest(succs) AS s FROM org_records)
         WHERE s['type'] = 'Successor' AND s.target IS NOT NULL),
parents AS (SELECT org_code, r.target AS target, r.rel_type AS rel_type
            FROM (SELECT org_code, unnest(rels) AS r FROM org_records) WHERE r.status = 'Active')
"""

ORG_TO_REGION_SQL = f"""
WITH {_ORG_EDGES_CTE},
codes AS (SELECT DISTINCT org_code FROM org_records),
cand AS (SELECT c.org_code, coalesce(s.successor, c.org_code) AS candidate FROM codes c LEFT JOIN succ s USING (org_code)),
res AS (SELECT DISTINCT * FROM (
    SELECT org_code, candidate AS region_code FROM cand WHERE candidate IN (SELECT region_code FROM regions)
    UNION ALL
    SELECT c.org_code, p.target FROM cand c JOIN parents p ON p.org_code = c.candidate
    WHERE c.candidate NOT IN (SELECT region_code FROM regions) AND p.target IN (SELECT region_code FROM regions)))
SELECT org_code, region_code FROM res
UNION ALL
SELECT org_code, CAST(NULL AS VARCHAR) FROM codes WHERE org_code NOT IN (SELECT org_code FROM res)
"""

ORG_RECORD_EDGES_SQL = """
SELECT DISTINCT * FROM (
  SELECT org_code, 'parent' AS kind, r.target AS target, r.rel_type AS detail
  FROM (SELECT org_code, unnest(rels) AS r FROM org_records) WHERE r.status = 'Active'
  UNION ALL
  SELECT org_code, 'successor', s.target, CAST(NULL AS VARCHAR)
  FROM (SELECT org_code, unnest(succs) AS s FROM org_records) WHERE s['type'] = 'Successor'
  UNION ALL
  SELECT org_code, 'role', r.id, CAST(NULL AS VARCHAR)
  FROM (SELECT org_code, unnest(roles) AS r FROM org_records) WHERE r.primary_role)
"""

_SMALL_AREA_CTE = """
p AS (SELECT area_code, year, age, CAST(coalesce(population, 0) AS BIGINT) AS population
      FROM area_populations WHERE area_code LIKE 'E01%'),
l AS (SELECT DISTINCT lookup_year AS year, lsoa11_code AS area_code, icb_code FROM area_lookup)
"""

BAND_POPULATION_SHARES_SQL = f"""
WITH {_SMALL_AREA_CTE},
a AS (SELECT *, CASE WHEN age = '90+' THEN 90 ELSE TRY_CAST(age AS INTEGER) END AS a FROM p),
b AS (SELECT a.year, l.icb_code,
             CASE WHEN a >= 90 THEN '90+'
                  ELSE CAST(CAST(floor(a / 10) * 10 AS INTEGER) AS VARCHAR) || '-' ||
                       CAST(CAST(floor(a / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS band,
             sum(population) AS population
      FROM a JOIN l USING (year, area_code) GROUP BY ALL)
SELECT year, icb_code, band, CAST(population AS BIGINT) AS population,
       population / nullif(sum(population) OVER (PARTITION BY year, icb_code), 0) AS share
FROM b
"""

POPULATION_YOY_RATIO_SQL = f"""
WITH {_SMALL_AREA_CTE},
t AS (SELECT p.year, l.icb_code, CAST(sum(population) AS BIGINT) AS population
      FROM p JOIN l USING (year, area_code) GROUP BY ALL)
SELECT icb_code, year, population,
       population / nullif(lag(population) OVER (PARTITION BY icb_code ORDER BY year), 0) AS ratio
FROM t
"""

NEW_BOUNDARY_POPULATIONS_SQL = """
WITH m AS (SELECT DISTINCT lsoa11_code, lsoa21_code FROM area_lookup
           WHERE lookup_year = (SELECT max(lookup_year) FROM area_lookup)),
mk AS (SELECT *, count(*) OVER (PARTITION BY lsoa11_code) AS k FROM m)
SELECT p.year, mk.lsoa21_code, p.age, sum(CAST(coalesce(p.population, 0) AS DOUBLE) / mk.k) AS population
FROM area_populations p JOIN mk ON mk.lsoa11_code = p.area_code
GROUP BY ALL
"""

DEPRIVATION_QUINTILE_SHARES_SQL = f"""
WITH {_SMALL_AREA_CTE},
s AS (SELECT lookup_year AS year, lsoa11_code, min(imd_score) AS imd_score FROM area_lookup
      WHERE imd_score IS NOT NULL GROUP BY ALL),
q AS (SELECT year, lsoa11_code,
             CAST(6 - ntile(5) OVER (PARTITION BY year ORDER BY imd_score, lsoa11_code) AS INTEGER) AS quintile
      FROM s),
areas AS (SELECT DISTINCT lookup_year AS year, lsoa11_code, icb_code FROM area_lookup),
ap AS (SELECT year, area_code AS lsoa11_code, sum(population) AS population FROM p GROUP BY ALL),
per AS (SELECT ap.year, areas.icb_code, q.quintile, sum(ap.population) AS population
        FROM ap JOIN areas USING (year, lsoa11_code) JOIN q USING (year, lsoa11_code) GROUP BY ALL)
SELECT year, icb_code, quintile, CAST(population AS BIGINT) AS population,
       population / nullif(sum(population) OVER (PARTITION BY year, icb_code), 0) AS share
FROM per
"""
