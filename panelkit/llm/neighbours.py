"""Approximate nearest neighbours through low-dimensional stable projections and kd-trees.

Vectors are projected to a few dimensions with normally distributed weights. The square of a projected distance, over
that of the true distance, then follows a chi-square distribution, whatever the data. A query looks at vectors in
order of their projected distance and computes true distances; it stops when a vector nearer than its current k-th
neighbour would hardly ever have a projection as far away as the next one.

The projected space is cut into cells by the top of a kd-tree, learned from a bounded sample. Every query first
searches its own cell; that bounds how far away other cells can matter, and only those are searched next. Inside a cell
a small kd-tree hands out the vectors leaf by leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table

PROJECTED = 8
# Share of vectors nearer than the current k-th neighbour whose projections lie within the searched distance.
CONFIDENCE = 0.99
# Vectors per cell, vectors per leaf, and the largest sample from which the cells are learned.
CELL_ROWS = 16_384
LEAF_ROWS = 64
SAMPLE_ROWS = 100_000
RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"
RESULT_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution with an even number of degrees of freedom."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - tail(middle) < share else (low, middle)
    return high


def projection(size: int, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, PROJECTED))


def kd_boxes(points: np.ndarray, leaf_rows: int) -> tuple[list[np.ndarray], list[tuple]]:
    """Leaves of a kd-tree that halves the widest side: row numbers of each, and the cuts that lead to it."""
    leaves, cuts, waiting = [], [], [(np.arange(len(points)), np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while waiting:
        rows, low, high = waiting.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            cuts.append((low, high))
            continue
        held = points[rows]
        side, half = int(np.ptp(held, axis=0).argmax()), len(rows) // 2
        ordered = np.argpartition(held[:, side], half)
        cut = held[ordered[half], side]
        below, above = high.copy(), low.copy()
        below[side] = above[side] = cut
        waiting += [(rows[ordered[:half]], low, below), (rows[ordered[half:]], above, high)]
    return leaves, cuts


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each of the boxes."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


def _nearest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, scores))[:k]
    return ids[best], scores[best]


def search_cell(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, stop: float) -> pd.DataFrame:
    """The ``k`` nearest vectors of one cell to each query, by incremental search of a kd-tree over their projections.

    ``queries`` has a ``bound``: a distance within which the query has found ``k`` neighbours elsewhere.
    """
    out = []
    if len(queries) and len(vectors):
        data, ids = np.array(vectors["vector"].tolist()), vectors["vec_id"].to_numpy()
        points = data @ projection(data.shape[1])
        leaves, _ = kd_boxes(points, LEAF_ROWS)
        low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
        for query, vector, bound in zip(queries["query_id"], np.array(queries["vector"].tolist()), queries["bound"]):
            far = box_distances(vector @ projection(len(vector)), low, high)
            found, scores = ids[:0], np.zeros(0)
            for leaf in np.argsort(far):
                reach = min(bound, scores[-1] if len(scores) == k else np.inf)
                if far[leaf] > stop * reach**2:
                    break
                rows = leaves[leaf]
                rows = rows[ids[rows] != query]
                exact = np.sqrt(((data[rows] - vector) ** 2).sum(axis=1))
                found, scores = _nearest(np.append(found, ids[rows]), np.append(scores, exact), k)
            out.append(pd.DataFrame({"query_id": query, "vec_id": found, "score": scores}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of all rows that can be compared.

    Left out are null ids, and vectors that are null, zero, or hold null or non-finite components. Exactly repeated rows
    count once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct())


def nearest_vectors(spark: SparkSession, df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` nearest rows of ``df`` to each row of ``queries``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance of the original vectors; ties go to the smaller id. A row is never its own
    neighbour. Both frames have the same columns; see :func:`usable_vectors` for the rows that take part. Vectors of
    different lengths have no distance, so each length is searched by itself. Fewer than ``k`` candidates are all
    returned; without any, the result is empty.
    """
    vectors, asked = usable_vectors(df, id_col, vector_col), usable_vectors(queries, id_col, vector_col).withColumnRenamed("vec_id", "query_id")
    found = spark.createDataFrame([], RANKED_SCHEMA)
    # a table of embeddings has one length, or a few when models were mixed
    for size in sorted(r["size"] for r in asked.select(F.size("vector").alias("size")).distinct().collect()):
        same = F.size("vector") == size
        found = found.union(_nearest_of_length(spark, vectors.filter(same), asked.filter(same), k, confidence))
    return found


def _nearest_of_length(spark: SparkSession, vectors: DataFrame, asked: DataFrame, k: int, confidence: float) -> DataFrame:
    """The ``k`` nearest ``vectors`` to each vector of ``asked``, all of one length."""
    # of equal vectors only the k + 1 smallest ids can be among anyone's k nearest
    same = Window.partitionBy("vector").orderBy("vec_id")
    vectors = checkpoint_table(vectors.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).drop("n"), spark, "vectors")
    total = vectors.count()
    sample = vectors.select("vector").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=5).limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], RANKED_SCHEMA)
    points = np.array(sample["vector"].tolist())
    points = points @ projection(points.shape[1])
    _, cuts = kd_boxes(points, max(1, math.ceil(len(points) * CELL_ROWS / total)))
    low, high = np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts])
    stop = chi_square_quantile(confidence, PROJECTED)

    def to_cells(batches: Iterator[pd.DataFrame], others: bool) -> Iterator[pd.DataFrame]:
        """Add the cell that holds each vector, or a row for each other cell within its reach."""
        for batch in batches:
            places = np.array(batch["vector"].tolist()).reshape(len(batch), -1)
            places = places @ projection(places.shape[1])
            far = [box_distances(p, low, high) for p in places]
            home = [int(f.argmin()) for f in far]
            if not others:
                yield batch.assign(cell=home)
                continue
            near = [np.setdiff1d(np.flatnonzero(f <= stop * b**2), h) for f, b, h in zip(far, batch["bound"], home)]
            yield batch.loc[batch.index.repeat([len(n) for n in near])].assign(cell=np.concatenate([*near, np.zeros(0, np.int64)]).astype(np.int64))

    placed = vectors.mapInPandas(partial(to_cells, others=False), "vec_id long, vector array<double>, cell long")
    query_schema = "query_id long, vector array<double>, bound double, cell long"

    def search(questions: DataFrame) -> DataFrame:
        return (questions.groupBy("cell").cogroup(placed.groupBy("cell"))
                .applyInPandas(lambda q, v: search_cell(q, v, k, stop), RESULT_SCHEMA))

    home = checkpoint_table(search(asked.withColumn("bound", F.lit(float("inf"))).mapInPandas(partial(to_cells, others=False), query_schema)), spark, "neighbours")
    reach = home.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).otherwise(float("inf")).alias("bound"))
    asked = asked.join(reach, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    away = search(asked.mapInPandas(partial(to_cells, others=True), query_schema))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (home.union(away).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings to every embedding whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(spark, vectors, vectors.filter("vec_id % 100 = 0"))
