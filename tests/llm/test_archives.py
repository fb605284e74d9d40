import base64
import hashlib

from panelkit.llm import archives
from panelkit.session import run_dir


def test_round_trip(spark):
    # made up for the test
    pages = [(1, "http://a/ b\r\nX: y", "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"), (2, None, None), (3, "http://c", ""), (4, "http://d", "same"), (5, "http://e", "same"),
             (5, "http://e", "same"), (6, "http://f", "x" * 3_000_000), (None, "http://g", "own")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(2)
    folder = run_dir(spark, "warc-test")
    archives.write_archives(archives.warc_records(df), folder)
    index = archives.index_archives(spark, folder)
    assert index.count() == len(pages)
    found = {r["page_id"]: r for r in archives.read_records(index, max_range=1000).collect()}
    for page, url, html in pages:
        raw, row = (html or "").encode(), found[page]
        assert row["payload_bytes"] == len(raw) and row["digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == {2: ("revisit", 3), 4: ("revisit", 5)}.get(page, ("response", None))
        assert row["payload"] is None if row["refers_to"] else bytes(row["payload"]) == raw
    one = archives.read_records(index.filter("url = 'http://f'")).collect()
    assert [r["page_id"] for r in one] == [6]


def test_empty_table(spark):
    folder = run_dir(spark, "warc-test")
    archives.write_archives(archives.warc_records(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert archives.read_records(archives.index_archives(spark, folder)).count() == 0
