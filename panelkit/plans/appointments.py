"""Appointment jobs: canonical extract, monthly wait-group shares, incremental refresh, practice lookup.

Wait shares pre-aggregate the raw extract to (month, sub-area, wait group)
before any join, so the hot sub-areas collapse to a handful of rows before
the shuffle and the organisation lookups join a small frame.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators import timeframe
from panelkit.session import shared_dir
from panelkit.sources import appointments as appt
from panelkit.sources import filesystem as fsys
from panelkit.sources import org_records as orgrec
from panelkit.sources.archives import list_members, read_members
from panelkit.sources.tables import read_table

WAIT_SHARE_COLUMNS = ["year", "month", "org", "wait_group", "numerator", "denominator", "value"]


def appointment_extract_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drifting appointment extract layouts as one typed table, period from the file name."""
    return appt.canonical_extract(read_table(spark, tables_dir, "appointment_counts"))


def appointment_extract_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical appointment table from zip archives of published CSV extracts, whatever their headers' layout.

    Members are named like the extract's source files. A column that no layout has stops the run.
    """
    members = list_members(spark, folder)
    raw = read_members(members, appt.EXTRACT_COLUMNS).withColumnRenamed("member", "source_file")
    # names come from the archives' directories, so that the rows are read once
    return appt.canonical_extract(raw, members.select(F.col("member").alias("source_file")))


def mapped_sub_areas(orgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successors of retired sub-areas, and the regional body (``org``) of each current code."""
    succ = orgrec.successors(orgs).withColumnRenamed("org_code", "sub_area")
    parent = orgrec.part_of(orgs).groupBy("code").agg(F.min("parent").alias("org"))
    return succ, parent


def attended_by_code(extract: DataFrame, orgs: DataFrame) -> DataFrame:
    """Attended appointments per (year, month, code, wait_group), retired codes moved to successors.

    ``extract`` holds the canonical rows of the preferred files (see
    ``preferred_extract``).
    """
    rows = (extract
            .filter(F.lower(F.col("status")) == "attended")
            .withColumn("wait_group", appt.wait_group())
            .filter(F.col("wait_group").isNotNull()))
    pre = rows.groupBy("year", "month", "sub_area", "wait_group").agg(F.sum("count").alias("n"))
    succ, _ = mapped_sub_areas(orgs)
    return (pre.join(succ, "sub_area", "left")
            .withColumn("code", F.coalesce("successor", "sub_area"))
            .drop("successor"))


def placed_counts(extract: DataFrame, orgs: DataFrame) -> DataFrame:
    """Attended appointments per (year, month, code, wait_group) with the code's regional body (or null)."""
    _, parent = mapped_sub_areas(orgs)
    return attended_by_code(extract, orgs).join(parent, "code", "left")


def shares_from_placed(placed: DataFrame) -> DataFrame:
    shares = (placed.groupBy("year", "month", "org", "wait_group").agg(F.sum("n").cast("long").alias("numerator")))
    denom = F.sum("numerator").over(Window.partitionBy("year", "month", "org"))
    return (shares.withColumn("denominator", denom.cast("long"))
            .withColumn("value", ratio("numerator", "denominator", 100.0))
            .select(*WAIT_SHARE_COLUMNS))


def unplaced_from_placed(placed: DataFrame) -> DataFrame:
    return (placed.filter(F.col("org").isNull())
            .groupBy("code").agg(F.sum("n").cast("long").alias("appointments"),
                                 F.countDistinct("year", "month").alias("months")))


def wait_shares_from_extract(extract: DataFrame, orgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shares, unplaced codes) from canonical extract rows and organisation records."""
    placed = placed_counts(extract, orgs)
    return shares_from_placed(placed), unplaced_from_placed(placed)


def appointment_wait_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of attended appointments per regional body in each wait group.

    Writes the monthly rows as a table partitioned by year and a report of the
    codes left without a regional body under the shared directory, and
    returns the written table.  The placed counts (months x codes x wait
    groups, already aggregated) are kept in memory between the two writes so
    that the raw extract is read once.
    """
    extract = appt.preferred_extract(read_table(spark, tables_dir, "appointment_counts"))
    placed = placed_counts(extract, read_table(spark, tables_dir, "org_records")).persist(
        StorageLevel.MEMORY_AND_DISK)
    out = shared_dir(spark, "panelkit", "appointment_wait_shares", uuid.uuid4().hex)
    # the shares are small (months x bodies x wait groups): one writer per year keeps one file per folder
    shares_from_placed(placed).repartition("year").write.partitionBy("year").parquet(f"{out}/shares")
    unplaced_from_placed(placed).write.parquet(f"{out}/unplaced_codes")
    placed.unpersist()
    return spark.read.parquet(f"{out}/shares").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "org", "wait_group", "numerator", "denominator",
        "value")


def wait_share_metrics(shares: DataFrame) -> DataFrame:
    """Monthly wait shares as metric-table rows, one metric per wait group."""
    return shares.select(F.concat(F.lit("Attended appointments waiting "), F.col("wait_group")).alias("metric"),
                         "year", "month", "org", F.col("numerator").cast("double"),
                         F.col("denominator").cast("double"))


def appointment_wait_share_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait-group shares of attended appointments per regional body: monthly, quarterly and annual.

    Monthly counts are summed into complete financial quarters and years (a
    period counts as complete when some body has all of its months); each
    share is the group's appointments as a percentage of the body's total in
    that period.
    """
    extract = appt.preferred_extract(read_table(spark, tables_dir, "appointment_counts"))
    shares, _ = wait_shares_from_extract(extract, read_table(spark, tables_dir, "org_records"))
    # months x bodies x wait groups: small, and read by all three frequencies
    monthly = wait_share_metrics(shares).persist(StorageLevel.MEMORY_AND_DISK)
    cols = ["metric", "year", "quarter", "month", "frequency", "org", "numerator", "denominator", "value"]
    months = monthly.select("metric", "year", F.lit(None).cast("int").alias("quarter"), "month",
                            F.lit("monthly").alias("frequency"), "org", "numerator", "denominator",
                            ratio("numerator", "denominator", 100.0).alias("value"))
    quarters = (timeframe.monthly_to_quarterly(monthly, how="sum", k=100.0)
                .withColumn("month", F.lit(None).cast("int")).select(*cols))
    years = (timeframe.monthly_to_annual(monthly, how="sum", k=100.0)
             .withColumn("quarter", F.lit(None).cast("int")).withColumn("month", F.lit(None).cast("int"))
             .select(*cols))
    return months.unionByName(quarters).unionByName(years)


WAIT_SHARE_SCHEMA = ("year int, month int, org string, wait_group string, numerator bigint, denominator bigint, "
                     "value double")


def refresh_wait_shares(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Add the months of the input that the output table at ``out_dir`` lacks.

    Each month is computed into a staging folder and committed with one
    rename to ``out_dir/data/year=Y/month=M``; a run stopped part way leaves
    whole months or none, and the next run computes only the months still
    missing.  Returns the full output table.
    """
    data_dir = f"{out_dir}/data"
    written = set()
    for ydir in fsys.list_subdirs(spark, data_dir):
        if ydir.startswith("year="):
            for mdir in fsys.list_subdirs(spark, f"{data_dir}/{ydir}"):
                if mdir.startswith("month="):
                    written.add((int(ydir[5:]), int(mdir[6:])))
    raw = read_table(spark, tables_dir, "appointment_counts")
    # one row per published file, kept so that the rows are searched for file names once and months are parsed per file
    files = appt.extract_files(raw).persist(StorageLevel.MEMORY_AND_DISK)
    months = files.filter(F.col("preferred")).select("year", "month").distinct()
    if written:
        done = spark.createDataFrame(sorted(written), "year int, month int")
        months = months.join(F.broadcast(done), ["year", "month"], "left_anti")
    # the list of months is bounded by the calendar
    missing = [(r.year, r.month) for r in months.collect()]
    if missing:
        todo = spark.createDataFrame(missing, "year int, month int")
        extract = appt.preferred_extract(raw, files.join(F.broadcast(todo), ["year", "month"], "left_semi"))
        shares, _ = wait_shares_from_extract(extract, read_table(spark, tables_dir, "org_records"))
        staging = f"{out_dir}/staging/{uuid.uuid4().hex}"
        # one writer per month, so each committed month folder holds one file
        shares.repartition("year", "month").write.partitionBy("year", "month").parquet(staging)
        for year, month in missing:
            src = f"{staging}/year={year}/month={month}"
            if fsys.exists(spark, src):
                if not fsys.rename(spark, src, f"{data_dir}/year={year}/month={month}"):
                    raise OSError(f"could not move {src} to {data_dir}")
            else:
                # a month whose rows are all filtered out still counts as written
                fsys.mkdirs(spark, f"{data_dir}/year={year}/month={month}")
    files.unpersist()
    if not fsys.exists(spark, data_dir):
        return spark.createDataFrame([], WAIT_SHARE_SCHEMA)
    # the schema is given: months without an attended appointment are folders without files
    return spark.read.schema(WAIT_SHARE_SCHEMA).option("basePath", data_dir).parquet(data_dir).select(
        "year", "month", "org", "wait_group", "numerator", "denominator", "value")


def appointment_refresh_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental wait-share refresh into a table kept under the shared directory for this input."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return refresh_wait_shares(spark, tables_dir, shared_dir(spark, "panelkit", "wait_shares_incremental", key))


def practice_region_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sub-area and regional body of each practice from its latest monthly file."""
    extract = appt.canonical_extract(read_table(spark, tables_dir, "appointment_counts"))
    orgs = read_table(spark, tables_dir, "org_records")
    # rows are counted per (practice, month, sub-area) before anything else, so a
    # practice with a large share of the extract is one small group per month;
    # the latest month is then picked on those counts, never by joining raw rows
    per_month = extract.groupBy("practice_code", "year", "month", "sub_area").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max(F.struct("year", "month")).over(Window.partitionBy("practice_code"))
    rows = (per_month.withColumn("_latest", latest)
            .filter((F.col("year") == F.col("_latest.year")) & (F.col("month") == F.col("_latest.month")))
            .drop("_latest"))
    succ, parent = mapped_sub_areas(orgs)
    counts = (rows
              .join(succ, "sub_area", "left")
              .withColumn("code", F.coalesce("successor", "sub_area"))
              .groupBy("practice_code", "year", "month", "code").agg(F.sum("n").alias("n")))
    pick = F.row_number().over(Window.partitionBy("practice_code").orderBy(F.desc("n"), F.asc("code")))
    best = counts.withColumn("_r", pick).filter(F.col("_r") == 1)
    return (best.join(parent, "code", "left")
            .select("practice_code", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("code").alias("sub_area"), F.col("org").alias("region_code")))


_EXTRACT_CTE = r"""
x AS (SELECT source_file,
             2000 + CAST(regexp_extract(source_file, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)_(\d{2})', 2) AS INTEGER) AS year,
             CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                  regexp_extract(source_file, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)_(\d{2})', 1)) AS INTEGER) AS month,
             contains(source_file, '/revised/') AS revised,
             practice_code, coalesce(sub_icb_location_code, ccg_code) AS sub_area, icb_code,
             trim(coalesce(appt_status, appointment_status)) AS raw_status,
             hcp_type, appt_mode, time_between_book_and_appt AS wait_band,
             CAST(count_of_appointments AS BIGINT) AS count
      FROM appointment_counts WHERE NOT contains(source_file, 'Daily'))
"""

APPOINTMENT_EXTRACT_CANONICAL_SQL = f"""
WITH {_EXTRACT_CTE}
SELECT source_file, year, month, revised, practice_code, sub_area, icb_code,
       upper(substr(raw_status, 1, 1)) || lower(substr(raw_status, 2)) AS status,
       hcp_type, appt_mode, wait_band, count
FROM x
"""

_ORG_CTE = """
succ AS (SELECT DISTINCT org_code AS sub_area, s.target AS successor
         FROM (SELECT org_code, unnest(succs) AS s FROM org_records)
         WHERE s['type'] = 'Successor' AND s.target IS NOT NULL),
par AS (SELECT org_code AS code, min(r.target) AS org
        FROM (SELECT org_code, unnest(rels) AS r FROM org_records)
        WHERE r.status = 'Active' AND r.rel_type = 'IS PART OF' GROUP BY 1)
"""

APPOINTMENT_WAIT_SHARES_SQL = f"""
WITH {_EXTRACT_CTE}, {_ORG_CTE},
hr AS (SELECT year, month, max(CAST(revised AS INTEGER)) AS has_rev FROM x GROUP BY ALL),
keep AS (SELECT x.* FROM x JOIN hr USING (year, month) WHERE revised OR has_rev = 0),
g AS (SELECT year, month, sub_area,
             CASE wait_band WHEN 'Same Day' THEN '0 to 1 weeks' WHEN '1 Day' THEN '0 to 1 weeks'
                            WHEN '2 to 7 Days' THEN '0 to 1 weeks' WHEN '8  to 14 Days' THEN '1 to 2 weeks'
                            WHEN '15  to 21 Days' THEN '2 to 3 weeks' WHEN '22  to 28 Days' THEN '3 to 4 weeks'
                            WHEN 'More than 28 Days' THEN 'over 4 weeks' END AS wait_group,
             count
      FROM keep WHERE lower(raw_status) = 'attended'),
c AS (SELECT g.year, g.month, coalesce(succ.successor, g.sub_area) AS code, g.wait_group, g.count
      FROM g LEFT JOIN succ USING (sub_area) WHERE g.wait_group IS NOT NULL),
o AS (SELECT c.year, c.month, par.org, c.wait_group, CAST(sum(c.count) AS BIGINT) AS numerator
      FROM c LEFT JOIN par USING (code) GROUP BY ALL)
SELECT year, month, org, wait_group, numerator,
       CAST(sum(numerator) OVER (PARTITION BY year, month, org) AS BIGINT) AS denominator,
       100.0 * numerator / nullif(sum(numerator) OVER (PARTITION BY year, month, org), 0) AS value
FROM o
"""

PRACTICE_REGION_LOOKUP_SQL = f"""
WITH {_EXTRACT_CTE}, {_ORG_CTE},
latest AS (SELECT practice_code, max(year * 100 + month) AS ym FROM x GROUP BY 1),
r AS (SELECT x.* FROM x JOIN latest ON latest.practice_code = x.practice_code AND x.year * 100 + x.month = latest.ym),
c AS (SELECT r.practice_code, r.year, r.month, coalesce(succ.successor, r.sub_area) AS code, count(*) AS n
      FROM r LEFT JOIN succ USING (sub_area) GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY practice_code ORDER BY n DESC, code) AS rn FROM c)
SELECT b.practice_code, b.year, b.month, b.code AS sub_area, par.org AS region_code
FROM b LEFT JOIN par USING (code) WHERE rn = 1
"""

APPOINTMENT_WAIT_SHARE_ROLLUPS_SQL = f"""
WITH s AS ({APPOINTMENT_WAIT_SHARES_SQL}),
m AS (SELECT 'Attended appointments waiting ' || wait_group AS metric, year, month, org,
             CAST(numerator AS DOUBLE) AS numerator, CAST(denominator AS DOUBLE) AS denominator,
             CASE WHEN month <= 3 THEN year - 1 ELSE year END AS fy,
             CAST(floor(((month + 8) % 12) / 3) + 1 AS INTEGER) AS q
      FROM s),
qa AS (SELECT metric, fy, q, org, count(DISTINCT month) AS n, coalesce(sum(numerator), 0) AS numerator,
              coalesce(sum(denominator), 0) AS denominator
       FROM m GROUP BY ALL),
ya AS (SELECT metric, fy, org, count(DISTINCT month) AS n, coalesce(sum(numerator), 0) AS numerator,
              coalesce(sum(denominator), 0) AS denominator
       FROM m GROUP BY ALL)
SELECT metric, year, CAST(NULL AS INTEGER) AS quarter, month, 'monthly' AS frequency, org, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator * 100 END AS value
FROM m
UNION ALL
SELECT metric, fy, q, CAST(NULL AS INTEGER), 'quarterly', org, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator * 100 END
FROM (SELECT *, max(CASE WHEN n = 3 THEN 1 ELSE 0 END) OVER (PARTITION BY metric, fy, q) AS ok FROM qa) WHERE ok = 1
UNION ALL
SELECT metric, fy, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), 'annual', org, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator * 100 END
FROM (SELECT *, max(CASE WHEN n = 12 THEN 1 ELSE 0 END) OVER (PARTITION BY metric, fy) AS ok FROM ya) WHERE ok = 1
"""
