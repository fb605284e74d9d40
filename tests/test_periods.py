import pytest

from panelkit.plans import periods
from tests.helpers import check_against_sql

CASES = [
    (periods.complete_periods, periods.COMPLETE_PERIODS_SQL),
    (periods.monthly_to_quarterly_mean, periods.MONTHLY_TO_QUARTERLY_MEAN_SQL),
    (periods.monthly_to_quarterly_sum, periods.MONTHLY_TO_QUARTERLY_SUM_SQL),
    (periods.monthly_to_annual_mean, periods.MONTHLY_TO_ANNUAL_MEAN_SQL),
    (periods.monthly_to_annual_sum, periods.MONTHLY_TO_ANNUAL_SUM_SQL),
    (periods.quarterly_to_annual_mean, periods.QUARTERLY_TO_ANNUAL_MEAN_SQL),
    (periods.quarterly_to_annual_sum, periods.QUARTERLY_TO_ANNUAL_SUM_SQL),
    (periods.full_year_gate, periods.FULL_YEAR_GATE_SQL),
    (periods.nearest_july_snapshot, periods.NEAREST_JULY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_period_jobs_match_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    check_against_sql(job(spark, tables), tables, sql)
