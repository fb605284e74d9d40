"""Streaming clean-up of provider returns into a table of the latest rows per key, restartable.

Raw return files arrive in any order and batch size.  Each micro-batch is
cleaned with the batch rules (``panelkit.sources.provider_returns``) and merged
with the kept rows of the data sets and months that it touches.  The merged
months become a new version of the table, under the batch's number; a month's
rows are those of its newest version, so that a read ranks nothing.

A version is written aside and moved into place in one rename.  A batch that is
replayed after a restart finds its version and changes nothing, or writes it
from the versions before it.  Unparseable periods go to a quarantine folder in
the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.sources import filesystem as fsys
from panelkit.sources.provider_returns import CLEAN_COLUMNS, keep_latest, parse_rows, split_parsed

RAW_COLUMNS = ["dataset", "period_label", "org_code", "org_name", "measure", "value_text", "published_at"]
MONTH = ["dataset", "year", "month"]
KEPT_SCHEMA = ("period_label string, org_code string, org_name string, measure string, value_text string, published_at timestamp, "
               "provider string, day int, value double, version long, dataset string, year int, month int")
KEPT_COLUMNS = [column.split()[0] for column in KEPT_SCHEMA.split(", ") if not column.startswith("version")]


def same_month(a: DataFrame, b: DataFrame, columns: list[str]):
    condition = F.lit(True)
    for c in columns:
        condition &= a[c].eqNullSafe(b[c])
    return condition


def latest_table(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Kept rows of every month in its newest version, or in its newest one earlier than ``before``."""
    table = f"{out_dir}/table"
    if not fsys.exists(spark, table):
        return spark.createDataFrame([], KEPT_SCHEMA).select(KEPT_COLUMNS)
    rows = spark.read.schema(KEPT_SCHEMA).parquet(table)
    if before is not None:
        rows = rows.filter(F.col("version") < before)
    # reads folder names only: one row per month and data set
    newest = rows.groupBy(*MONTH).agg(F.max("version").alias("version"))
    return rows.join(newest, same_month(rows, newest, [*MONTH, "version"]), "left_semi").select(KEPT_COLUMNS)


def publish(rows: DataFrame, out_dir: str, place: str, partitions: list[str]) -> None:
    """Write ``rows`` aside and move them to ``place`` in one rename."""
    spark, aside = rows.sparkSession, f"{out_dir}/staging/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partitions).parquet(aside)
    if not fsys.rename(spark, aside, f"{out_dir}/{place}"):
        raise OSError(f"could not move {aside} to {out_dir}/{place}")


def upsert_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Merge one micro-batch of raw returns into the table; what a batch has written before stays as it is."""
    spark = batch.sparkSession
    good, bad = split_parsed(parse_rows(batch.select(*RAW_COLUMNS)))
    if not fsys.exists(spark, f"{out_dir}/quarantine/batch={batch_id}"):
        publish(bad, out_dir, f"quarantine/batch={batch_id}", [])
    if not fsys.exists(spark, f"{out_dir}/table/version={batch_id}"):
        kept, touched = latest_table(spark, out_dir, before=batch_id), good.select(*MONTH).distinct()
        kept = kept.join(touched, same_month(kept, touched, MONTH), "left_semi")
        merged = keep_latest(good.select(KEPT_COLUMNS).unionByName(kept).dropDuplicates(RAW_COLUMNS))
        # few files per month, and several writers for a large one
        publish(merged.hint("rebalance", *MONTH), out_dir, f"table/version={batch_id}", MONTH)


def start_latest_returns_stream(spark: SparkSession, source: str, out_dir: str, schema,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the clean-up stream over the raw return files at ``source`` (runs until caught up).

    ``source`` is a folder that receives new Parquet files, or one Parquet file;
    a single file is watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not fsys.is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return (reader.parquet(source).writeStream
            .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, out_dir))
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True)
            .start())


def run_latest_returns_stream(spark: SparkSession, source: str, out_dir: str, schema,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream until every available file is consumed; return the kept rows."""
    start_latest_returns_stream(spark, source, out_dir, schema, max_files_per_trigger).awaitTermination()
    return latest_table(spark, out_dir).select(*CLEAN_COLUMNS)
