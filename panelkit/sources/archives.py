"""CSV members of zip archives as rows.

The directory of every archive is read first, so that its members are spread over the tasks. A task then unpacks its
members as it reads them and never holds a whole one.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyarrow import csv as pacsv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.files import clean_header

BATCH_ROWS = 10_000
# Text that is parsed at once.
BLOCK_BYTES = 2**20
# The largest field that is still taken for data rather than for a missing quote.
MAX_FIELD = 2**31 - 1


class UnknownColumnError(ValueError):
    """A member has a column that no known layout has."""


def open_archive(path: str) -> zipfile.ZipFile:
    """A zip archive in any store that the workers reach; only the parts that are asked for are read."""
    store, name = fs.FileSystem.from_uri(path) if "://" in path or ":/" in path else (fs.LocalFileSystem(), path)
    return zipfile.ZipFile(store.open_input_file(name))


def list_members(spark: SparkSession, folder: str, pattern: str = r"(?i)\.csv$") -> DataFrame:
    """``archive`` and ``member`` for each member of the zip archives in ``folder`` whose name matches ``pattern``."""
    wanted = re.compile(pattern)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_archive(path) as archive:
                    names = [n for n in archive.namelist() if wanted.search(n)]
                yield pd.DataFrame({"archive": [path] * len(names), "member": names}, dtype=object)

    # only names are read here: the content column is pruned
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path")
    return paths.mapInPandas(listed, "archive string, member string")


def read_members(members: DataFrame, columns: list[str], encoding: str = "utf-8") -> DataFrame:
    """Rows of the given members: ``archive``, ``member`` and the text of ``columns``, each found by its header.

    A column that a member lacks is null there, and one that is not among ``columns`` stops the run. Values come back as
    they were written, with their blanks and line breaks; an empty field is null unless it is quoted.
    """
    schema = pa.schema([(name, pa.string()) for name in ["archive", "member", *columns]])

    def rows_of(path: str, member: str) -> Iterator[pa.RecordBatch]:
        with open_archive(path) as archive:
            with archive.open(member) as raw:
                given = next(csv.reader(io.TextIOWrapper(raw, encoding, newline="")), [])
            header = [clean_header(name) for name in given]
            if unknown := [name for name in header if name not in columns]:
                raise UnknownColumnError(f"{member} in {path} has unknown columns: {unknown}")

            def batch_of(values: Iterable[pa.Array], size: int) -> pa.RecordBatch:
                found = dict(zip(header, values, strict=True))
                return pa.RecordBatch.from_arrays([pa.array([path] * size), pa.array([member] * size), *(found.get(name, pa.nulls(size, pa.string())) for name in columns)],
                                                  schema=schema)

            # columns go by their place, so that a header may hold any names
            places = [str(i) for i in range(len(given))]
            reading = pacsv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES, encoding=encoding, column_names=places, skip_rows_after_names=1)
            values = pacsv.ConvertOptions(column_types=dict.fromkeys(places, pa.string()), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
            done = 0
            try:
                with archive.open(member) as raw:
                    for batch in pacsv.open_csv(raw, reading, pacsv.ParseOptions(newlines_in_values=True), values):
                        yield batch_of(batch.columns, batch.num_rows)
                        done += batch.num_rows
                return
            except pa.ArrowInvalid:
                # a row longer than a block, or quotes that need a more lenient reader: the rest is read row by row
                pass
            with archive.open(member) as raw:
                # a line without any field is no row
                filled = (row for row in csv.reader(io.TextIOWrapper(raw, encoding, newline=""), quoting=csv.QUOTE_NOTNULL) if row)
                rows = islice(filled, done + 1, None)
                while batch := list(islice(rows, BATCH_ROWS)):
                    yield batch_of([pa.array(values, pa.string()) for values in zip(*batch, strict=True)], len(batch))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(MAX_FIELD)
        for batch in batches:
            for path, member in zip(*(column.to_pylist() for column in batch.columns)):
                yield from rows_of(path, member)

    tasks = 4 * members.sparkSession.sparkContext.defaultParallelism
    return members.select("archive", "member").repartition(tasks).mapInArrow(read, ", ".join(f"`{name}` string" for name in schema.names))
