import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.plans import appointments, provider_returns
from panelkit.sources.provider_returns import parse_period, parse_value, provider_code
from panelkit.streaming.provider_returns import latest_table, run_latest_returns_stream, upsert_batch
from tests.helpers import assert_same_rows, check_against_sql

SQL_CASES = [
    (appointments.appointment_extract_canonical, appointments.APPOINTMENT_EXTRACT_CANONICAL_SQL),
    (appointments.appointment_wait_shares, appointments.APPOINTMENT_WAIT_SHARES_SQL),
    (appointments.practice_region_lookup, appointments.PRACTICE_REGION_LOOKUP_SQL),
    (appointments.appointment_wait_share_rollups, appointments.APPOINTMENT_WAIT_SHARE_ROLLUPS_SQL),
    (provider_returns.provider_returns_latest, provider_returns.PROVIDER_RETURNS_LATEST_SQL),
    (provider_returns.emergency_4hr_waits, provider_returns.EMERGENCY_4HR_WAITS_SQL),
    (provider_returns.delayed_discharge_monthly, provider_returns.DELAYED_DISCHARGE_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_source_jobs_match_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    check_against_sql(job(spark, tables), tables, sql)


def test_period_value_and_code_parsing(spark):
    # made-up labels and codes covering every layout and the junk cases
    rows = [("2021-MAR", "1,234", " r001"), ("01-03-2021", ".", "R00102"), ("Mar 2021", "[c]", "R001-X"),
            ("2021-03-15", "N/A", "R002"), ("2021-13-40", "*", "R003"), ("March 2021", "", "r004 "),
            ("2021-ABC", None, "R005")]
    df = spark.createDataFrame(rows, "period_label string, value_text string, org_code string")
    got = df.select(parse_period().alias("p"), parse_value().alias("v"), provider_code().alias("c")).collect()
    assert [tuple(r.p) for r in got] == [(2021, 3, None), (2021, 3, None), (2021, 3, None), (2021, 3, 15),
                                         (None, None, None), (None, None, None), (None, None, None)]
    assert [r.v for r in got] == [1234.0, None, None, None, None, None, None]
    assert [r.c for r in got] == ["R001", "R001", "R001", "R002", "R003", "R004", "R005"]


def test_stream_equals_batch_in_any_order_and_after_restart(spark, data_root):
    tables = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{tables}/provider_returns.parquet")
    scratch = tempfile.mkdtemp(prefix="returns-stream-")
    src = os.path.join(scratch, "incoming")
    # later publications arrive first: files written newest-first, three rows groups each
    parts = raw.withColumn("_b", F.pmod(F.hash("org_code", "period_label", "measure", "published_at"), F.lit(5)))
    for b in [4, 3]:
        parts.filter(F.col("_b") == b).drop("_b").write.parquet(os.path.join(src, f"part={b}"))
    out = os.path.join(scratch, "out")
    schema = raw.schema
    run_latest_returns_stream(spark, os.path.join(src, "*"), out, schema, max_files_per_trigger=1)
    # the stream stops; more files arrive; it restarts from its checkpoint
    for b in [0, 2, 1]:
        parts.filter(F.col("_b") == b).drop("_b").write.parquet(os.path.join(src, f"part={b}"))
    result = run_latest_returns_stream(spark, os.path.join(src, "*"), out, schema, max_files_per_trigger=2)
    batch = provider_returns.cleaned_returns(spark, tables)
    assert_same_rows(result, batch.toPandas())
    again = run_latest_returns_stream(spark, os.path.join(src, "*"), out, schema)
    assert again.count() == result.count()
    # a batch replayed after a stop adds nothing, and neither do the same rows in a new batch
    for batch_id in (0, 99):
        upsert_batch(raw, batch_id, out)
        assert latest_table(spark, out).count() == batch.count()


def test_incremental_refresh_resumes_without_duplicates(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scratch = tempfile.mkdtemp(prefix="refresh-")
    part_dir = os.path.join(scratch, "partial")
    raw = spark.read.parquet(f"{tables}/appointment_counts.parquet")
    # first run sees only 2019 files, as if later months had not arrived yet
    raw.filter(F.col("source_file").contains("/2019/")).write.parquet(f"{part_dir}/appointment_counts.parquet")
    spark.read.parquet(f"{tables}/org_records.parquet").write.parquet(f"{part_dir}/org_records.parquet")
    out = os.path.join(scratch, "out")
    first = appointments.refresh_wait_shares(spark, part_dir, out)
    assert first.select("year").distinct().collect()[0].year == 2019
    # an interrupted run leaves a staging folder behind; it must be ignored
    os.makedirs(os.path.join(out, "staging", "interrupted", "year=2020", "month=1"))
    full = appointments.refresh_wait_shares(spark, tables, out)
    expected = appointments.wait_shares_from_extract(
        appointments.appt.preferred_extract(raw), spark.read.parquet(f"{tables}/org_records.parquet"))[0]
    assert_same_rows(full, expected.toPandas())
    n = full.count()
    assert appointments.refresh_wait_shares(spark, tables, out).count() == n


def test_refresh_searches_the_extract_for_file_names_once(spark, tmp_path, monkeypatch):
    # made-up extract: a revised month with a repeated row, months without attended or counted rows, and files that take no part
    rows = [("p/Jan_21.csv", "Attended", 1), ("p/revised/Jan_21.csv", " attended", 2), ("p/revised/Jan_21.csv", " attended", 2), ("p/Feb_21.csv", "DNA", 4),
            ("p/Mar_21.csv", "Attended", None), ("p/Daily_Jan_21.csv", "Attended", 8), ("p/notes.csv", "Attended", 16), (None, "Attended", 32)]
    orgs = spark.createDataFrame([("A1", [("Active", "IS PART OF", "Q1")], [])], "org_code string, rels array<struct<status string, rel_type string, target string>>, "
                                 "succs array<struct<type string, target string>>")
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    def table(_spark, _tables_dir, name):
        if name == "org_records":
            return orgs
        extract = spark.createDataFrame(rows, "source_file string, appt_status string, count_of_appointments long")
        extract = extract.selectExpr("*", "'A1' as ccg_code", "'Same Day' as time_between_book_and_appt", *[
            f"cast(null as string) as {c}" for c in ("practice_code", "sub_icb_location_code", "icb_code", "appointment_status", "hcp_type", "appt_mode")])
        return extract.mapInArrow(count, extract.schema)

    monkeypatch.setattr(appointments, "read_table", table)
    months = [(2021, 1, "Q1", "0 to 1 weeks", 4, 4, 100.0), (2021, 3, "Q1", "0 to 1 weeks", None, None, None)]
    assert sorted(map(tuple, appointments.refresh_wait_shares(spark, "", str(tmp_path)).collect())) == months
    # once for the names and once for the counts
    assert reads.value == 2 * len(rows)
    # a written month stays as it is; a new one is added
    rows += [("p/revised/Jan_21.csv", "Attended", 64), ("p/Apr_21.csv", "Attended", 5)]
    again = appointments.refresh_wait_shares(spark, "", str(tmp_path)).collect()
    assert sorted(map(tuple, again)) == [*months, (2021, 4, "Q1", "0 to 1 weeks", 5, 5, 100.0)]


def test_months_are_parsed_per_file(spark):
    # made-up names: an original with its revision, a month without one, and files that take no part
    names = ["p/Jan_21.csv", "p/revised/Jan_21.csv", "p/Feb_21.csv", "p/notes.csv", "p/revised/notes.csv", "p/Daily_Feb_21.csv", None]
    raw = spark.createDataFrame([(n, 1) for n in names * 2], "source_file string, count_of_appointments long")
    raw = raw.selectExpr("*", *[f"cast(null as string) as {c}" for c in appointments.appt.EXTRACT_COLUMNS if c != "count_of_appointments"])
    files = {r["source_file"]: r["preferred"] for r in appointments.appt.extract_files(raw).collect()}
    assert files == {"p/Jan_21.csv": False, "p/revised/Jan_21.csv": True, "p/Feb_21.csv": True, "p/notes.csv": False, "p/revised/notes.csv": False}
    extract = appointments.appt.preferred_extract(raw)
    assert sorted(r["source_file"] for r in extract.collect()) == ["p/Feb_21.csv"] * 2 + ["p/revised/Jan_21.csv"] * 2
    plan = extract._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp" in line]
