"""Bodies that are alike in age structure and deprivation, to compare their performance with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans.geography import BAND_POPULATION_SHARES_SQL, DEPRIVATION_QUINTILE_SHARES_SQL, band_population_shares, deprivation_quintile_shares
from panelkit.session import checkpoint_table

PEERS = 5


def standardised(shares: DataFrame) -> DataFrame:
    """``org``, ``part`` and ``z``: each share centred on its mean over all bodies and divided by its standard deviation.

    A body without a share has 0 there. Parts that are equal everywhere are left out.
    """
    grid = shares.select("org").distinct().join(F.broadcast(shares.groupBy("part").agg(F.lit(0.0).alias("none"))))
    full = grid.join(shares, ["org", "part"], "left").select("org", "part", F.coalesce("share", "none").alias("share"))
    every = Window.partitionBy("part")
    return (full.withColumn("mean", F.avg("share").over(every)).withColumn("sd", F.stddev_pop("share").over(every))
            .withColumn("spread", F.max("share").over(every) > F.min("share").over(every))
            .filter("spread").select("org", "part", ((F.col("share") - F.col("mean")) / F.col("sd")).alias("z")))


def nearest_profiles(profiles: DataFrame, peers: int = PEERS) -> DataFrame:
    """The ``peers`` nearest other bodies of each one by Euclidean distance; ties go to the smaller code.

    ``profiles`` has a row per body and part. The number of regional bodies bounds the pairs.
    """
    other = profiles.select(F.col("org").alias("peer"), "part", F.col("z").alias("other_z"))
    pairs = profiles.join(other, "part").filter("org <> peer").groupBy("org", "peer").agg(F.sqrt(F.sum((F.col("z") - F.col("other_z")) ** 2)).alias("distance"))
    # sums of the same numbers in another order differ in their last bits, which must not decide a tie
    nearest = Window.partitionBy("org").orderBy(F.round("distance", 10), "peer")
    return pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= peers).select("org", "peer", "rank", "distance")


def peer_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five regional bodies most like each one in the latest year with both populations by age and by deprivation."""
    shares = checkpoint_table(
        band_population_shares(spark, tables_dir).select("year", F.col("icb_code").alias("org"), F.concat(F.lit("age "), "band").alias("part"), "share")
        .union(deprivation_quintile_shares(spark, tables_dir).select("year", "icb_code", F.concat(F.lit("deprivation "), F.col("quintile").cast("string")), "share"))
        .filter("org is not null"), spark, "body-shares")
    kind = F.split("part", " ")[0]
    year = shares.groupBy("year").agg(F.count_distinct(kind).alias("kinds")).filter("kinds = 2").agg(F.max("year")).first()[0]
    latest = shares.filter(F.col("year") == F.lit(year))
    both = latest.groupBy("org").agg(F.count_distinct(kind).alias("kinds")).filter("kinds = 2").select("org")
    return nearest_profiles(standardised(latest.join(both, "org", "left_semi"))).select(F.lit(year).cast("int").alias("year"), "*")


PEER_BODIES_SQL = f"""
WITH shares AS (SELECT year, icb_code AS org, 'a' AS kind, CAST(band AS VARCHAR) AS part, share FROM ({BAND_POPULATION_SHARES_SQL}) WHERE icb_code IS NOT NULL
                UNION ALL SELECT year, icb_code, 'd', CAST(quintile AS VARCHAR), share FROM ({DEPRIVATION_QUINTILE_SHARES_SQL}) WHERE icb_code IS NOT NULL),
latest AS (SELECT * FROM shares WHERE year = (SELECT max(year) FROM (SELECT year FROM shares GROUP BY year HAVING count(DISTINCT kind) = 2))),
orgs AS (SELECT org FROM latest GROUP BY org HAVING count(DISTINCT kind) = 2),
full_grid AS (SELECT o.org, p.kind, p.part, coalesce(l.share, 0) AS share
              FROM orgs o CROSS JOIN (SELECT DISTINCT kind, part FROM latest WHERE org IN (SELECT org FROM orgs)) p LEFT JOIN latest l USING (org, kind, part)),
z AS (SELECT org, kind, part, (share - avg(share) OVER w) / stddev_pop(share) OVER w AS z FROM full_grid
      WINDOW w AS (PARTITION BY kind, part) QUALIFY max(share) OVER w > min(share) OVER w),
pairs AS (SELECT a.org, b.org AS peer, sqrt(sum((a.z - b.z) ** 2)) AS distance FROM z a JOIN z b USING (kind, part) WHERE a.org <> b.org GROUP BY ALL)
SELECT (SELECT CAST(max(year) AS INTEGER) FROM latest) AS year, org, peer,
       CAST(row_number() OVER (PARTITION BY org ORDER BY round(distance, 10), peer) AS INTEGER) AS rank, distance
FROM pairs QUALIFY rank <= 5
"""
