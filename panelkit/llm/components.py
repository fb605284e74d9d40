"""Connected components of a large graph, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import checkpoint_table


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Smallest node of each node's component, from ``links`` with two comparable, non-null columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node that has a link to another one. Alternating star contraction:
    every node links its larger neighbours to its smallest one, then its smaller neighbours. The number of links never
    grows, a node with many links is split over tasks by partial aggregation, and a few rounds suffice.
    """
    smallest = lambda df: df.groupBy("a").agg(F.min("b").alias("m"))
    edges, before = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        edges = checkpoint_table(edges, spark, "components")
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before or not state["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        least = smallest(both).withColumn("m", F.least("a", "m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(smallest(large), "a")
        edges = (small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(small.select("a", F.col("m").alias("b"))).distinct())
