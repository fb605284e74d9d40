"""Positions in one order over a whole table, without a task that holds it.

Rows are dealt to ranges of the order, numbered within each range, and moved up by the sizes of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import checkpoint_table


def ranked(spark: SparkSession, df: DataFrame, order: list[Column], within: list[str] | None = None) -> DataFrame:
    """Add ``position`` (1 to n without gaps) by ``order`` and ``total`` (n), separately for each value of ``within``.

    The order should be total: rows that are equal in it get their positions in any order. Equal leading columns don't
    crowd a range as long as later ones differ. An empty table stays empty.
    """
    within = within or []
    # ranges come from a sample, so they are written once and not computed again for the second use
    ranges = checkpoint_table(df.repartitionByRange(*[F.col(c) for c in within], *order).withColumn("__range", F.spark_partition_id()), spark, "ranges")
    # one row per range and group that occur together: a range of the order holds many groups or part of one
    earlier = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("__range", *within).agg(F.count(F.lit(1)).alias("__n"))
    keys = ["__range", *within]
    sizes = sizes.select(*[F.col(k).alias(f"__of_{k}") for k in keys], F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
                         F.sum("__n").over(Window.partitionBy(*within)).alias("total"))
    numbered = ranges.withColumn("__place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (numbered.join(sizes, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys])
            .select(*df.columns, (F.col("__before") + F.col("__place")).alias("position"), "total"))


def tile(tiles: int, position: str = "position", total: str = "total") -> Column:
    """Number of the run that a position falls in when n rows are cut into ``tiles`` runs of equal count, larger ones first."""
    size, larger, at = F.floor(F.col(total) / tiles), F.col(total) % tiles, F.col(position)
    in_larger = larger * (size + 1)
    return F.when(at <= in_larger, F.ceil(at / (size + 1))).otherwise(larger + F.ceil((at - in_larger) / size)).cast("int")


def every(step: int, start: int = 1, position: str = "position") -> Column:
    """Whether a position is ``start`` or a whole number of steps after it."""
    return (F.col(position) >= start) & ((F.col(position) - start) % step == 0)
