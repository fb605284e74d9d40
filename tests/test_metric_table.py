import math

import pytest

from panelkit.operators import geography
from panelkit.plans import metric_table, provider_returns
from panelkit.plans.provider_returns import AMBULANCE_RESPONSE_ALL_PERIODS_SQL
from tests.helpers import check_against_sql


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ambulance_response_matches_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    check_against_sql(provider_returns.ambulance_response_all_periods(spark, tables), tables, AMBULANCE_RESPONSE_ALL_PERIODS_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_metric_table_keys_and_values(spark, data_root, which, monkeypatch):
    search, searches = geography.nearest_known_providers, []
    monkeypatch.setattr(geography, "nearest_known_providers", lambda *given: searches.append(given) or search(*given))
    out = metric_table.regional_metric_table(spark, f"{data_root}/{which}").toPandas()
    assert not out.duplicated(["metric", "year", "quarter", "month", "frequency", "org"]).any()
    assert out["org"].str.startswith("Q").all()
    assert set(out["frequency"]) == {"monthly", "quarterly", "annual"}
    for start in ("Proportion of attendances seen", "Delayed discharges", "Proportion of attended GP", "Beds occupied", "Disease prevalence",
                  "Proportion of population in age band", "Population in deprivation quintile"):
        assert out["metric"].str.startswith(start).any(), start
    share = out[out["metric"].str.startswith("Proportion of population in age band")]
    assert all(math.isclose(v, 100) for v in share.groupby(["year", "org"])["value"].sum())
    # returns, beds and staff use the same neighbours
    assert len(searches) == 1
