"""Store web pages as WARC archives and read selected records back through an index.

Archives are written by Spark's text writer: a record is one line, and the line separator is the double line break that
ends every WARC record. That keeps the writer's commit protocol, so a lost executor leaves no half-written archive.
Indexing walks each archive once, from header to header, and notes every record's offset, length, URL and digest.
Selected records are then read in offset order, neighbours in one byte range.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table, run_dir, sized_broadcast

RECORD_END = "\r\n\r\n"
PAGE_URI = "urn:page:"
# Digests of revisit records follow this profile: the payload equals that of the record referred to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string"
RECORD_SCHEMA = "page_id long, url string, record_type string, digest string, payload_bytes long, refers_to long, payload binary"
# Bytes read at a time when indexing; the largest gap bridged and the largest range when reading records.
SCAN_BYTES, MAX_GAP, MAX_RANGE = 1 << 20, 1 << 16, 1 << 23
INDEX_ROWS = 4096


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32: its 160 bits as four numbers of 40 bits, eight digits each."""
    digest = F.sha1(payload.cast("binary"))
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record per page, as text without its closing line breaks.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id is a response, and
    the others are revisits of it, which carry the HTTP header only. Shorter payloads are always responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), sha1_base32(html).alias("digest"), F.octet_length(html).alias("size"))
    repeated = (pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                .filter("n > 1").select("digest", "original", F.lit(True).alias("repeated")))
    # few payloads repeat, so their ids usually go to the pages and html is not shuffled
    pages = pages.join(sized_broadcast(checkpoint_table(repeated, pages.sparkSession, "payloads")), "digest", "left")
    repeats = F.col("repeated").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.when(repeats, http).otherwise(F.concat(http, "html"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    # white space would end the field or start a new one
    address = F.regexp_replace("url", r"[\x00-\x20]", "+")
    return pages.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(repeats, "revisit").otherwise("response"), F.lit("\r\n"),
        field("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_URI}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Target-URI", address),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(repeats, F.concat(F.lit(f"<{PAGE_URI}"), "original", F.lit(">")))),
        field("WARC-Profile", F.when(repeats, F.lit(SAME_PAYLOAD))),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block,
    ).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    records.write.option("lineSep", RECORD_END).text(folder)


def _opened(path: str):
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _header(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def _walk(path: str) -> Iterator[tuple]:
    """Index rows of one archive; payloads are skipped, not parsed."""
    with _opened(path) as raw:
        file, offset, size = io.BufferedReader(raw, SCAN_BYTES), 0, raw.size()
        while offset < size:
            file.seek(offset)
            lines = []
            while (line := file.readline()) not in (b"\r\n", b""):
                lines.append(line)
            head = _header(b"".join(lines))
            length = file.tell() - offset + int(head["Content-Length"])
            yield path, offset, length, head.get("WARC-Target-URI"), head["WARC-Payload-Digest"].removeprefix("sha1:")
            offset += length + len(RECORD_END)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Written index of the archives in ``folder``, from which records are selected: archive, offset, length, URL and payload digest."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = [f.split()[0] for f in INDEX_SCHEMA.split(", ")], []
        for batch in batches:
            for path in batch["path"]:
                for row in _walk(path):
                    rows.append(row)
                    if len(rows) == INDEX_ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    # only names and lengths are read here: the content column is pruned
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path")
    return checkpoint_table(files.repartition(spark.sparkContext.defaultParallelism * 4).mapInPandas(walk, INDEX_SCHEMA), spark, "warc-index")


def _parsed(raw: bytes) -> tuple:
    head, _, block = raw.partition(b"\r\n\r\n")
    head, (http, _, payload) = _header(head), block.partition(b"\r\n\r\n")
    page = lambda uri: int(uri[1:-1].removeprefix(PAGE_URI)) if uri and len(uri) > len(PAGE_URI) + 2 else None
    revisit = head["WARC-Type"] == "revisit"
    if revisit:
        digest, payload = head["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    size = int(_header(http)["Content-Length"]) if revisit else len(payload)
    return page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], digest, size, page(head.get("WARC-Refers-To")), payload


def read_records(selected: DataFrame, max_gap: int = MAX_GAP, max_range: int = MAX_RANGE) -> DataFrame:
    """Read the index rows in ``selected`` back as records; a revisit has a null payload.

    Rows are sorted by archive and offset. Neighbours whose gap is at most ``max_gap`` bytes are read in one range of at
    most ``max_range`` bytes (or one record, if that is longer).
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, name, file = [f.split()[0] for f in RECORD_SCHEMA.split(", ")], None, None

        def read(span: list[tuple[int, int]]) -> pd.DataFrame:
            first = span[0][0]
            held = file.read_at(span[-1][0] + span[-1][1] - first, first)
            rows = pd.DataFrame([_parsed(held[o - first : o - first + n]) for o, n in span], columns=names)
            return rows.astype({"page_id": "Int64", "refers_to": "Int64"})

        span: list[tuple[int, int]] = []
        for batch in batches:
            for path, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if span and (path != name or offset - sum(span[-1]) > max_gap or offset + length - span[0][0] > max_range):
                    yield read(span)
                    span = []
                if path != name:
                    name, file = path, _opened(path)
                span.append((int(offset), int(length)))
        if span:
            yield read(span)

    return (selected.select("archive", "offset", "length").repartition("archive").sortWithinPartitions("archive", "offset")
            .mapInPandas(fetch, RECORD_SCHEMA))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives under the shared directory and list the records read back from them.

    Null html is an empty payload; a null URL has no field in its record; pages with a null id are written with an
    empty one. Repeated rows of a page are responses if it is the original of its payload.
    """
    folder = run_dir(spark, "warc")
    write_archives(warc_records(read_table(spark, tables_dir, "pages")), folder)
    records = read_records(index_archives(spark, folder))
    return records.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "url")
