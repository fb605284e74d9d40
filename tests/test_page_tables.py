import re

import pytest

from panelkit.plans import catalogue
from panelkit.sources.page_tables import read_page_tables, table_slots

# Made-up pages and the texts of their slots by (table, row, column).
PAGES = {
    "<TABLE><tr><TH colspan=2>a</th><th RowSpan='2'> b&nbsp;\n c </th><tr><td>1<td>2</table>":
        {(1, 1, 1): "a", (1, 1, 2): "a", (1, 1, 3): "b c", (1, 2, 1): "1", (1, 2, 2): "2", (1, 2, 3): "b c"},
    "<table><tr><td>see <table><caption>no</caption><tr><td>in</td></tr></table> &amp; m<b>or</b>e</td><td></td></tr></table><table><td>x</table>":
        {(1, 1, 1): "see & more", (1, 1, 2): "", (2, 1, 1): "in", (3, 1, 1): "x"},
    # a cell takes the next free slot, and one that reaches past the last row ends there
    "<table><tr><td>1</td><td rowspan=3>2</td><td>3</td></tr><tr><td colspan=3>4</td><td>5</td></tr></table>":
        {(1, 1, 1): "1", (1, 1, 2): "2", (1, 1, 3): "3", (1, 2, 1): "4", (1, 2, 2): "2", (1, 2, 3): "4", (1, 2, 4): "5"},
    "<!-- <table><tr><td>x</td></tr></table> --><p>none</p></td></table>": {},
    "<table><tr><td colspan='x' rowspan=0>open": {(1, 1, 1): "open"},
    "": {},
}


@pytest.mark.parametrize("html", PAGES)
def test_slots(html):
    found = [(slot[:3], slot[3]) for slot in table_slots(html)]
    assert dict(found) == PAGES[html] and len(found) == len(PAGES[html])


def test_stored_pages(spark, data_root):
    path = f"{data_root}/sf0.01"
    found = catalogue.page_tables(spark, path).toPandas()
    assert not found.duplicated(["page_id", "table_no", "row", "col"]).any() and found["is_header"].any()
    pages = {r["page_id"]: re.sub(r"(?s)<!--.*?-->", "", r["html"] or "") for r in spark.read.parquet(f"{path}/code_pages.parquet").collect()}
    assert {p: g["table_no"].max() for p, g in found.groupby("page_id")} == {p: n for p, html in pages.items() if (n := len(re.findall("(?i)<table", html)))}
    # tables of published lists have no holes: every row is as wide as its table
    whole = found[found["table_no"] == 1].groupby(["page_id", "row"])["col"].agg(["count", "max"])
    assert (whole["count"] == whole["max"]).all()


def test_null_pages_give_nothing(spark):
    pages = spark.createDataFrame([("a", None), (None, "<table><tr><td>1</table>")], "page_id string, html string")
    assert [tuple(r) for r in read_page_tables(pages).collect()] == [(None, 1, 1, 1, "1", False)]
