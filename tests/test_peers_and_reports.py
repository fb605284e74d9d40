import pytest

from panelkit.plans import peers, report_cells

from .helpers import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peers_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = peers.peer_bodies(spark, path)
    check_against_sql(found, path, peers.PEER_BODIES_SQL)
    assert found.count() > 0


def test_nearest_profiles(spark):
    shares = [("a", "x", 0.1), ("b", "x", 0.1), ("c", "x", 0.4), ("a", "y", 0.5), ("b", "y", 0.5), ("c", "y", 0.5), ("c", "z", 0.2)]
    profiles = peers.standardised(spark.createDataFrame(shares, "org string, part string, share double"))
    # y is equal everywhere; a and b lack z and have 0 there
    assert {r["part"] for r in profiles.collect()} == {"x", "z"}
    found = {(r["org"], r["rank"]): (r["peer"], round(r["distance"], 6)) for r in peers.nearest_profiles(profiles).collect()}
    far = round((2 * (3 / 2**0.5) ** 2) ** 0.5, 6)
    assert found == {("a", 1): ("b", 0.0), ("a", 2): ("c", far), ("b", 1): ("a", 0.0), ("b", 2): ("c", far), ("c", 1): ("a", far), ("c", 2): ("b", far)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_report_cells_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    check_against_sql(report_cells.metric_report_cells(spark, path), path, report_cells.METRIC_REPORT_CELLS_SQL)


def test_sheets_are_read_back_whole(spark):
    values = [("m", "Q2", 2020, 1.5), ("m", "Q1", 2021, None), ("m", "Q1", 2019, None), ("k", "Q9", 2020, 0.0)]
    names = spark.createDataFrame([("Q1", "One"), ("Q2", None)], "org string, name string")
    cells = report_cells.sheet_cells(spark.createDataFrame(values, "metric string, org string, year int, value double"), names).collect()
    at = {(c["sheet"], c["row"], c["col"]): c for c in cells}
    assert len(at) == len(cells) == 3 * 5 + 2 * 3 and at["m", 2, 2]["character"] == "One" and at["m", 3, 2]["is_blank"]
    read = {(s, at[s, r, 1]["character"], int(at[s, 1, c]["numeric"])): cell["numeric"] for (s, r, c), cell in at.items() if r > 1 and c > 2}
    assert read == {("m", o, y): 1.5 if (o, y) == ("Q2", 2020) else None for o in ("Q1", "Q2") for y in (2019, 2020, 2021)} | {("k", "Q9", 2020): 0.0}
