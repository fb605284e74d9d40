import json
import os
import re
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from panelkit.plans import catalogue
from panelkit.sources import archives, files
from tests.helpers import check_against_sql


def _scratch():
    return tempfile.mkdtemp(prefix="panelkit-files-")


def test_read_csv_layouts_unions_aliases_and_tokens(spark):
    d = _scratch()
    old = os.path.join(d, "old")
    new = os.path.join(d, "new")
    os.makedirs(old)
    os.makedirs(new)
    # older layout: byte-order mark on the first header, 'ccg_code' for the area, '.' for missing
    with open(os.path.join(old, "Jan_19.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿practice, ccg_code ,count\nP1,00A,5\nP2,00B,.\n")
    # newer layout: different area name and an extra column; 'N/A' and '-' for missing
    with open(os.path.join(new, "Jul_22.csv"), "w", encoding="utf-8") as fh:
        fh.write("practice,sub_icb_location_code,count,mode\nP3,01C,N/A,Face\nP4, 02D ,-,Video\n")
    # Latin-1 file with an accented name
    with open(os.path.join(d, "latin.csv"), "w", encoding="latin-1") as fh:
        fh.write("practice,sub_icb_location_code,count\nP5,Santé,7\n")
    aliases = {"area": ["sub_icb_location_code", "ccg_code"]}
    df = files.read_csv_layouts(spark, [old, new], aliases)
    got = {r.practice: r for r in df.collect()}
    assert set(df.columns) == {"practice", "area", "count", "mode", "source_file"}
    assert got["P1"].area == "00A" and got["P1"]["count"] == "5" and got["P1"].mode is None
    assert got["P2"]["count"] is None and got["P3"]["count"] is None and got["P4"]["count"] is None
    assert got["P4"].area == "02D"
    assert got["P3"].source_file.endswith("Jul_22.csv")
    lat = files.read_csv_layouts(spark, [os.path.join(d, "latin.csv")], aliases, encoding="ISO-8859-1").first()
    assert lat.area == "Santé"


@pytest.fixture
def zips():
    """Archives with made-up extracts: drifting headers, quoted commas, quotes, line breaks and blanks."""
    d = _scratch()
    with zipfile.ZipFile(os.path.join(d, "a.zip"), "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("data/APPT_Jan_21.csv", '\ufeffpractice,count\nP1,3\nP2,"1,200"\n\n" P ""3""\r\nx ",\n"",5\n')
        zf.writestr("data/README.txt", "not a table\n")
        zf.writestr("data/empty.csv", "")
    with zipfile.ZipFile(os.path.join(d, "b.zip"), "w") as zf:
        zf.writestr("APPT_Feb_21.csv", "mode,practice\r\né,P4\r\n")
        zf.writestr("APPT_Mar_21.csv", "practice\n" + "P5\n" * 25_000)
    return d


def test_zip_members_keep_every_value(spark, zips):
    rows = archives.read_members(archives.list_members(spark, zips), ["practice", "count", "mode"])
    found = sorted((r["member"], r["practice"], r["count"], r["mode"]) for r in rows.filter("member not like '%Mar%'").collect())
    assert found == sorted([("data/APPT_Jan_21.csv", "P1", "3", None), ("data/APPT_Jan_21.csv", "P2", "1,200", None), ("data/APPT_Jan_21.csv", ' P "3"\r\nx ', None, None),
                            ("data/APPT_Jan_21.csv", "", "5", None), ("APPT_Feb_21.csv", "P4", None, "é")], key=lambda r: r[:2])
    assert rows.filter("member like '%Mar%'").count() == 25_000


def test_rows_longer_than_a_block_are_read(spark, tmp_path):
    # made-up rows, one of them longer than the text that is parsed at once
    rows = [(f"P{i}", None if i % 3 else "") for i in range(60_000)] + [("long", "x\n" * archives.BLOCK_BYTES), ("last", "é")]
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "practice,mode\n" + "".join(f'{p},' + ("" if m is None else f'"{m}"') + "\n" for p, m in rows))
    found = archives.read_members(archives.list_members(spark, str(tmp_path)), ["practice", "mode"]).collect()
    assert [(r["practice"], r["mode"]) for r in found] == rows


def test_an_unknown_column_stops_the_run(spark, zips):
    with pytest.raises(Exception, match="APPT_Feb_21.csv in .*b.zip has unknown columns: .'mode'"):
        archives.read_members(archives.list_members(spark, zips), ["practice", "count"]).count()


def test_json_records_explode_nested_array(spark):
    d = _scratch()
    doc = {"features": [{"properties": {"code": "E1", "name": "A"}}, {"properties": {"code": "E2", "name": "B"}}]}
    with open(os.path.join(d, "doc.json"), "w") as fh:
        json.dump(doc, fh, indent=1)
    out = files.read_json_records(spark, d, "features")
    props = out.select("properties.code", "properties.name").collect()
    assert sorted(tuple(r) for r in props) == [("E1", "A"), ("E2", "B")]


def test_page_links_match_a_plain_parser(spark):
    # pages made up for the test
    html = ('<html><body><a href="/a.csv">Monthly <b>data</b>\n file</a> text '
            '<A class="x" HREF=\'https://h/b.xlsx?x=1\'>Book</A>'
            '<table><tr><th>Code</th><th>Beds</th></tr><tr><td>R1</td><td> 12 </td></tr>'
            '<tr><td>R2</td></tr></table></body></html>')
    pages = spark.createDataFrame([(1, "https://h/p", html), (2, "https://h/q", "<p>none</p>")],
                                  "page_id int, url string, html string")
    links = files.page_links(pages).orderBy("page_id", "position").collect()
    want = [(m.group(1), " ".join(re.sub(r"<[^>]*>", " ", m.group(2)).split()))
            for m in re.finditer(r"(?is)<a\s[^>]*?href\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a>", html)]
    assert [(r.href, r.text) for r in links] == want


def test_select_sources_keeps_preferred_variant_per_period(spark):
    names = ["pub/2021/Jan_21.csv", "pub/2021/revised/Jan_21.csv", "pub/2021/Feb_21.csv",
             "pub/2021/Daily_Feb_21.csv", "pub/2021/notes.txt"]
    cat = spark.createDataFrame([(n,) for n in names], "source_file string")
    period = F.regexp_extract("source_file", r"([A-Z][a-z]{2}_\d{2})", 1)
    out = files.select_sources(cat, include=[r"\.csv$"], exclude=["Daily"], period=period, prefer="/revised/")
    assert sorted(r.source_file for r in out.collect()) == ["pub/2021/Feb_21.csv", "pub/2021/revised/Jan_21.csv"]


def test_page_links_job_covers_every_anchor(spark, data_root):
    tables = f"{data_root}/sf0.01"
    out = catalogue.page_links(spark, tables)
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    expected = sum(len(re.findall(r"(?is)<a\s[^>]*?href\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a>", r.html))
                   for r in pages.select("html").collect())
    assert out.count() == expected


def test_page_links_job_matches_sql(spark, data_root):
    tables = f"{data_root}/sf0.01"
    check_against_sql(catalogue.page_links(spark, tables), tables, catalogue.PAGE_LINKS_SQL)
