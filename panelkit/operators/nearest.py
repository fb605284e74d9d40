"""Exact k-nearest search between two point sets without forming all pairs.

Points are placed in 3-D grids of earth-centred coordinates with cell edge
``c_L = base_m * 2**L`` for levels L = 0..LEVELS-1.  Every point outside the
3 x 3 x 3 block of cells around a query point is more than ``c_L`` away in a
straight line, hence also along the ellipsoid, so the reference points closer
than ``c_L`` are all inside that block and their ranks among the block's
points are their true ranks.

Two passes find the ``n`` nearest.  From cell counts (no pairs) comes the first
level whose block holds at least ``n`` reference points; the distances to the
few points in that block bound how far away the ``n`` nearest can be.  The
second pass forms pairs in the block of the smallest cells larger than that
bound.  Cells start at a few metres, so that dense towns do not meet as a
whole.  The work is equi-joins on cell keys plus windows per query point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.geodesy import WGS84_A, ecef, geodesic_m



def _offsets():
    """The 27 cell offsets of a 3 x 3 x 3 block."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])


def _with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = ecef(lat, lon)
    return df.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def average_rank(order_col: str, partition: list[str]):
    """Rank with ties given the mean of the positions they span (1-based)."""
    w = Window.partitionBy(*partition).orderBy(order_col)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, order_col))
    return F.rank().over(w) + (ties - 1) / 2.0


LEVELS = 20
BASE_M = 40.0


def _level_cells(df: DataFrame, base_m: float) -> DataFrame:
    """One row per point and level with the point's cell at that level."""
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    size = F.lit(base_m) * F.pow(F.lit(2.0), F.col("_level"))
    return (df.withColumn("_level", F.explode(levels))
            .withColumn("_size", size)
            .withColumn("_cx", F.floor(F.col("_x") / F.col("_size")))
            .withColumn("_cy", F.floor(F.col("_y") / F.col("_size")))
            .withColumn("_cz", F.floor(F.col("_z") / F.col("_size"))))


def _neighbours(df: DataFrame) -> DataFrame:
    """Replace each row's cell by the 27 cells of the block around it."""
    cols = [c for c in df.columns if c not in ("_cx", "_cy", "_cz")]
    return (df.select(*cols, "_cx", "_cy", "_cz", F.explode(_offsets()).alias("_o"))
            .select(*cols, (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                    (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                    (F.col("_cz") + F.col("_o.dz")).alias("_cz")))


def candidate_pairs(query: DataFrame, reference: DataFrame, n: int, base_m: float = BASE_M) -> DataFrame:
    """Pairs that include each query point's ``n`` nearest, with a distance ``_bound`` that those do not exceed."""
    if 2.2 * WGS84_A > base_m * 2 ** (LEVELS - 1):
        raise ValueError("base_m too small for the number of levels")
    q = _with_xyz(query.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                  .select("org_code", F.col("latitude").alias("_qlat"), F.col("longitude").alias("_qlon")),
                  "_qlat", "_qlon")
    r = _with_xyz(reference.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                  .select("known_code", F.col("latitude").alias("_rlat"), F.col("longitude").alias("_rlon")),
                  "_rlat", "_rlon")
    keys = ["_level", "_cx", "_cy", "_cz"]
    ref_cells = _level_cells(r, base_m).select("known_code", "_rlat", "_rlon", *keys)
    counts = ref_cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    q_cells = _level_cells(q, base_m).select("org_code", "_qlat", "_qlon", *keys)
    top = LEVELS - 1
    first_level = (_neighbours(q_cells.select("org_code", *keys)).join(counts, keys)
                   .groupBy("org_code", "_level").agg(F.sum("_k").alias("_k"))
                   .filter(F.col("_k") >= n)
                   .groupBy("org_code").agg(F.min("_level").alias("_first")))
    chosen = (q.select("org_code").join(first_level, "org_code", "left")
              .select("org_code", F.coalesce("_first", F.lit(top)).alias("_level")))

    def pairs_at(levels: DataFrame) -> DataFrame:
        return (_neighbours(q_cells.join(levels, ["org_code", "_level"])).join(ref_cells, keys)
                .withColumn("distance_m", geodesic_m("_qlat", "_qlon", "_rlat", "_rlon")))

    closest = F.row_number().over(Window.partitionBy("org_code").orderBy("distance_m"))
    bound = (pairs_at(chosen).select("org_code", "distance_m", closest.alias("_r")).filter(F.col("_r") <= n)
             .groupBy("org_code").agg(F.max("distance_m").alias("_bound")))
    level = F.when(F.col("_bound") < base_m, 0).otherwise(F.floor(F.log2(F.col("_bound") / base_m)) + 1)
    return (pairs_at(bound.withColumn("_level", F.least(level, F.lit(top)).cast("int")))
            .select("org_code", "known_code", "distance_m", "_bound"))


def nearest(query: DataFrame, reference: DataFrame, n: int = 2, base_m: float = BASE_M) -> DataFrame:
    """For each query point, the reference points with average rank <= ``n`` by distance.

    ``query`` has columns (org_code, latitude, longitude); ``reference`` has
    (known_code, latitude, longitude); rows with null coordinates take no part.
    Returns org_code, known_code, distance_m, rank (average ranks for ties,
    so ties may keep more than ``n`` rows).
    """
    pairs = candidate_pairs(query, reference, n, base_m).filter(F.col("distance_m") <= F.col("_bound"))
    return (pairs.withColumn("rank", average_rank("distance_m", ["org_code"]))
            .filter(F.col("rank") <= n)
            .select("org_code", "known_code", "distance_m", "rank"))


def distance_weights(pairs: DataFrame) -> DataFrame:
    """Weight ``1 - d / sum(d)`` over the kept partners of each org.

    A lone partner gets weight 1; when all distances are 0 every partner gets
    ``1 / count``.
    """
    w = Window.partitionBy("org_code")
    total, cnt = F.sum("distance_m").over(w), F.count(F.lit(1)).over(w)
    weight = (F.when(cnt == 1, F.lit(1.0))
              .when(total == 0, F.lit(1.0) / cnt)
              .otherwise(F.lit(1.0) - F.col("distance_m") / total))
    return pairs.withColumn("weight", weight)
