import datetime

import pytest

from panelkit.plans import waits

from .helpers import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regional_waits_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = waits.waiting_times_regional(spark, path)
    assert found.filter("value is not null").select("frequency").distinct().count() >= 2
    check_against_sql(found, path, waits.WAITING_TIMES_REGIONAL_SQL)


def test_thresholds(spark):
    may = datetime.date(2022, 5, 1)
    cells = [("ICB", "QA", "A", "Total", h, v) for h, v in ((">0-1", 5.0), (">17-18", 3.0), (">18-19", 2.0), (">51-52", 1.0), (">104", 4.0), (waits.ALL_PATHWAYS, 15.0))]
    cells += [("ICB", "QA", "A", "Surgery", ">0-1", 99.0), ("ICB", "QB", "NATIONAL TOTAL", "Total", ">0-1", 9.0), ("62-DAY (ALL)", "QA", None, None, "Total Treated", 8.0)]
    rows = spark.createDataFrame([(s, o, n, p, h, v, may) for s, o, n, p, h, v in cells],
                                 "sheet string, org string, org_name string, part string, header string, value double, period date")
    found = {r["metric"]: (r["org"], r["year"], r["month"], r["numerator"], r["denominator"]) for r in waits.long_waits(rows).collect()}
    assert found == {waits.REFERRAL_METRIC.format(n): ("QA", 2022, 5, late, 15.0) for n, late in ((18, 7.0), (52, 4.0), (65, 4.0))} | {waits.CANCER_METRIC: ("QA", 2022, 5, 8.0, 8.0)}
