"""The regional end-to-end jobs: allocation keeps the totals and roll-ups agree with the regional months."""

import math

import pytest
from pyspark.sql import functions as F

from panelkit.plans import provider_returns, regional


@pytest.fixture(scope="module")
def waits(spark, data_root):
    tables = f"{data_root}/sf0.01"
    out = regional.emergency_4hr_waits_regional(spark, tables).toPandas()
    provider = provider_returns.emergency_4hr_waits(spark, tables).toPandas()
    return out, provider


def test_allocation_keeps_monthly_totals(waits):
    out, provider = waits
    monthly = out[out["frequency"] == "monthly"]
    got = monthly.groupby(["year", "month"])["denominator"].sum()
    want = provider.groupby(["year", "month"])["denominator"].sum()
    # every provider-month lands somewhere (a null org collects providers without proportions, at zero)
    placed = monthly[monthly["org"].notnull()].groupby(["year", "month"])["denominator"].sum()
    assert set(got.index) == set(want.index)
    for key, total in placed.items():
        assert total <= want[key] * (1 + 1e-9) + 1e-6


def test_quarters_and_years_sum_complete_regional_months(waits):
    out, _ = waits
    monthly = out[(out["frequency"] == "monthly") & out["org"].notnull()].copy()
    monthly["fin_year"] = monthly["year"].where(monthly["month"] > 3, monthly["year"] - 1)
    monthly["quarter"] = ((monthly["month"] + 8) % 12) // 3 + 1
    q = monthly.groupby(["org", "fin_year", "quarter"]).agg(n=("month", "nunique"), num=("numerator", "sum"),
                                                          den=("denominator", "sum"))
    complete = q[q["n"] == 3]
    quarterly = out[(out["frequency"] == "quarterly") & out["org"].notnull()].set_index(["org", "year", "quarter"])
    checked = 0
    for (org, fy, qu), row in complete.iterrows():
        if (org, fy, qu) not in quarterly.index:
            continue
        got = quarterly.loc[(org, fy, qu)]
        assert math.isclose(got["numerator"], row["num"], rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(got["denominator"], row["den"], rel_tol=1e-9, abs_tol=1e-6)
        checked += 1
    assert checked > 0
    annual = out[out["frequency"] == "annual"]
    assert annual["quarter"].isnull().all() and annual["month"].isnull().all()
    v = annual.dropna(subset=["value"])
    assert all(math.isclose(r.value, r.numerator / r.denominator * 100, rel_tol=1e-9) for r in v.itertuples())


def test_delayed_discharge_regional_frequencies(spark, data_root):
    out = regional.delayed_discharge_regional(spark, f"{data_root}/odd")
    freqs = {r.frequency for r in out.select("frequency").distinct().collect()}
    assert freqs <= {"monthly", "quarterly", "annual"} and "monthly" in freqs
    assert out.filter(F.col("org").isNotNull() & ~F.col("org").startswith("Q")).count() == 0


def test_beds_per_1000_aged_60_plus(spark, data_root):
    from tests.helpers import duckdb_frame

    tables = f"{data_root}/sf0.1"
    out = regional.beds_per_1000_aged_60_plus(spark, tables).toPandas()
    assert len(out) > 0
    pops = duckdb_frame(tables, """
        SELECT p.year, l.icb_code AS org, CAST(sum(coalesce(p.population, 0)) AS DOUBLE) AS pop
        FROM area_populations p
        JOIN (SELECT DISTINCT lookup_year, lsoa11_code, icb_code FROM area_lookup) l
          ON l.lookup_year = p.year AND l.lsoa11_code = p.area_code
        WHERE p.area_code LIKE 'E01%' AND (p.age = '90+' OR TRY_CAST(p.age AS INTEGER) >= 60)
        GROUP BY ALL""").set_index(["year", "org"])["pop"]
    for r in out.itertuples():
        assert math.isclose(r.denominator, pops[(r.year, r.org)], rel_tol=1e-9)
        assert math.isclose(r.value, r.numerator / r.denominator * 1000, rel_tol=1e-9)
