"""Raw published files read into DataFrames: CSV layouts, nested JSON, web pages.

Publishers change column names between releases, mark missing values with
tokens, ship some files in Latin-1 and list their downloads on web pages.
The readers here absorb that drift so the jobs downstream see one schema:

* ``read_csv_layouts``: many CSV files unioned by column name, headers
  cleaned, aliases mapped to canonical names, null tokens turned into nulls,
  the source path kept per row;
* ``explode_json_records``: an array inside JSON documents as one row per
  element;
* ``page_links``: anchors of stored pages;
* ``select_sources``: a file catalogue narrowed by include/exclude patterns,
  keeping one preferred variant per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens that published CSV files use for a missing value.
NULL_TOKENS = [".", "N/A", "-", ""]


def clean_header(name: str) -> str:
    """Column name with a byte-order mark (or its Latin-1 reading) removed and blanks trimmed."""
    for junk in ("\ufeff", "ï»¿"):
        if name.startswith(junk):
            name = name[len(junk):]
    return name.strip()


def rename_aliases(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """For each canonical name, the first alias present becomes that column; absent ones give null."""
    out = df
    for canonical, names in aliases.items():
        present = [n for n in names if n in out.columns]
        if canonical in out.columns:
            continue
        if present:
            out = out.withColumnRenamed(present[0], canonical)
        else:
            out = out.withColumn(canonical, F.lit(None).cast("string"))
    return out


def null_tokens(col: str, tokens: list[str] = NULL_TOKENS) -> Column:
    """The column trimmed, with published missing-value tokens as null."""
    c = F.trim(F.col(col))
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def read_csv_layouts(spark: SparkSession, paths: list[str], aliases: dict[str, list[str]] | None = None,
                     tokens: list[str] = NULL_TOKENS, encoding: str = "UTF-8") -> DataFrame:
    """CSV files of drifting layouts as one string-typed frame.

    Each path (a file, folder or glob) is read with its own header, header
    names are cleaned, ``aliases`` (canonical -> alternative names) are
    applied, and the layouts are unioned by name with missing columns null.
    Every value is trimmed and ``tokens`` become null.  ``source_file`` holds
    the path of the file each row came from.
    """
    frames = []
    for path in paths:
        df = (spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False)
              .option("mode", "PERMISSIVE").csv(path))
        df = df.toDF(*[clean_header(c) for c in df.columns])
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
        if aliases:
            df = rename_aliases(df, aliases)
        frames.append(df)
    if not frames:
        return spark.createDataFrame([], "source_file string")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*[null_tokens(c, tokens).alias(c) if c != "source_file" else F.col(c) for c in out.columns])


def explode_json_records(docs: DataFrame, array_path: str) -> DataFrame:
    """One row per element of the array at ``array_path`` (dotted) of parsed JSON documents.

    Struct elements are flattened to their fields; documents without the
    array give no rows.
    """
    out = docs.select(F.explode(F.col(array_path)).alias("_e"))
    field = out.schema["_e"].dataType
    if isinstance(field, T.StructType):
        return out.select("_e.*")
    return out.select(F.col("_e").alias("value"))


def read_json_records(spark: SparkSession, path: str, array_path: str) -> DataFrame:
    """Multi-line JSON documents at ``path`` exploded at ``array_path``."""
    return explode_json_records(spark.read.option("multiLine", True).json(path), array_path)


# An anchor with its href (group 1) and inner text (group 2).
ANCHOR_PATTERN = r"(?is)<a\s[^>]*?href\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a>"


def squish(text: Column) -> Column:
    """Tags removed, runs of blanks collapsed to one, ends trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", " "), r"\s+", " "))


def page_links(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every anchor of every page: id, position, href and the link text squished.

    The extraction is a column expression, so pages are processed where they
    are stored, one row in, one row per anchor out.
    """
    pairs = F.arrays_zip(F.regexp_extract_all(F.col(html_col), F.lit(ANCHOR_PATTERN), 1).alias("href"),
                         F.regexp_extract_all(F.col(html_col), F.lit(ANCHOR_PATTERN), 2).alias("text"))
    return (pages.select(id_col, F.posexplode(pairs).alias("position", "_a"))
            .select(id_col, "position", F.col("_a.href").alias("href"), squish(F.col("_a.text")).alias("text")))


def select_sources(catalogue: DataFrame, include: list[str], exclude: list[str] | None = None,
                   period: Column | None = None, prefer: str | None = None, name_col: str = "source_file"
                   ) -> DataFrame:
    """Files of a catalogue kept by pattern, one per period.

    A file is kept when it matches every ``include`` pattern and no
    ``exclude`` pattern.  With ``period`` (a column expression over the
    name), only one file per period survives: one matching ``prefer`` if any,
    else the greatest name.  The catalogue is a list of files, so it is small.
    """
    keep = F.lit(True)
    for p in include:
        keep = keep & F.col(name_col).rlike(p)
    for p in exclude or []:
        keep = keep & ~F.col(name_col).rlike(p)
    kept = catalogue.filter(keep)
    if period is None:
        return kept
    pref = F.col(name_col).rlike(prefer).cast("int") if prefer else F.lit(0)
    order = Window.partitionBy("_period").orderBy(pref.desc(), F.col(name_col).desc())
    return (kept.withColumn("_period", period)
            .withColumn("_r", F.row_number().over(order))
            .filter(F.col("_r") == 1)
            .drop("_r", "_period"))
