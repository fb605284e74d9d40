"""Session-level helpers: where shared output goes and how small sides are joined."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived lookup may have before it is joined by
# shuffle instead of broadcast.  Dimension tables of this library (regional
# bodies, providers x years x bodies, months) stay far below it.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's shared checkpoint directory.

    The folder comes from ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``); jobs that must write tables or cut
    lineage put their output there so that every executor can read it back.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    base = base.rstrip("/")
    return "/".join([base, *parts]) if parts else base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared directory."""
    return shared_dir(spark, "panelkit", job, uuid.uuid4().hex)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The size is checked with a count of the (small, usually aggregated) side;
    beyond the bound the frame is returned unchanged and the join falls back to
    a shuffle join, where adaptive execution can still split skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_table(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, cutting lineage.

    Used between stages of iterative jobs so that a lost executor recomputes
    from the written table instead of from the whole history.
    """
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
