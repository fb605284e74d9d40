import datetime

import pytest

from panelkit.operators import geography
from panelkit.plans import health
from panelkit.sources.tables import read_table


def test_disease_prevalence(spark):
    # made up for the test
    rows = [("P1", "2020-21", "AF", "TOTAL", 10, 100, "S1"), ("P1", "2020-21", "AF", "TOTAL", 10, 100, "S1"), ("P2", "2020-21", "AF", "TOTAL", 5, 50, "S2"),
            ("P1", "2020-21", "AST", "06OV", 9, 90, "S1"), ("P1", "2020-21", "BP", "45OV", 1, 2, "S1"), ("P2", "2020-21", "CHD", "TOTAL", None, 50, "S2"),
            ("P2", "2021-22", "AF", "TOTAL", 6, 50, None)]
    registers = spark.createDataFrame(rows, "practice_code string, financial_year string, disease_code string, list_type string, register_count long, list_size long, sub_area_code string")
    regions = spark.createDataFrame([("S1", "QA"), ("S2", "QA")], "org_code string, region_code string")
    found = {(r["disease_code"], r["year"]): (r["numerator"], r["denominator"], r["value"]) for r in health.disease_prevalence(registers, regions).collect()}
    assert found == {("AF", 2020): (15, 150, 10), ("AST", 2020): (9, 100, 9), ("AF", 2021): (6, 50, 12)}


def test_july_staff(spark):
    day = datetime.date
    rows = [("R1-X", "Acute", day(2020, 6, 30), "Nurses", "FTE", 5.0), ("R1", "Acute", day(2020, 8, 31), "Nurses", "FTE", 7.0),
            ("R1", "Acute", day(2020, 7, 31), "Nurses", "FTE", None), ("R1", "Acute", day(2020, 7, 31), "Nurses", "HC", 9.0)]
    staff = spark.createDataFrame(rows, "org_code string, org_type string, snapshot_date date, staff_group string, count_type string, total double")
    assert [tuple(r) for r in health.july_staff(staff).collect()] == [("R1", "Nurses", 2020, 5.0)]


def test_regional_beds(spark):
    rows = [("night", 2020, q, "quarterly", "QA", 8.0, 10.0) for q in (1, 2, 3)] + [("night", 2019, 4, "quarterly", "QA", 4.0, 10.0), ("day", 2020, 1, "quarterly", "QA", 1.0, 0.0)]
    found = {(r["metric"], r["year"], r["quarter"]): (r["numerator"], r["denominator"], r["value"]) for r in health.regional_beds(
        spark.createDataFrame(rows, "metric string, year int, quarter int, frequency string, org string, numerator double, denominator double")).collect()}
    assert found["night", 2020, None] == found[health.BED_TOTAL, 2020, None] == (28, 40, 70)
    assert found[health.BED_TOTAL, 2020, 1] == (9, 10, 90) and found["day", 2020, 1] == (1, 0, None)
    assert ("day", 2020, None) not in found


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_small_areas_add_up_to_their_districts(spark, data_root, which):
    pops, lookup = (read_table(spark, f"{data_root}/{which}", name) for name in ("area_populations", "area_lookup"))
    split = geography.split_district_populations(pops, lookup, 2020)
    assert split.count() == split.select("year", "lsoa11_code", "band").distinct().count() > 0
    totals = {(r[0], r[1]): r[2] for r in split.groupBy("year", "district_code").sum("population").collect()}
    truth = {(r[0], r[1]): r[2] or 0 for r in pops.filter("year > 2020").groupBy("year", "area_code").sum("population").collect()}
    assert all(truth[key] == pytest.approx(value) for key, value in totals.items())
    shares = geography.regional_band_shares(split).groupBy("year", "icb_code").sum("share").collect()
    assert all(r[2] == pytest.approx(1) for r in shares)
