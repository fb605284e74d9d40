import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelkit.operators import ranking
from panelkit.plans import practices

from .helpers import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bodies_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    check_against_sql(practices.practice_body_complete(spark, path), path, practices.PRACTICE_BODY_COMPLETE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_equals_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    check_against_sql(practices.practice_wait_ranking(spark, path), path, practices.PRACTICE_WAIT_RANKING_SQL)


def test_a_practice_without_any_body_keeps_its_row(spark):
    registers = spark.createDataFrame([("p1", "2020-21", "S1"), ("p1", "2021-22", None), ("p2", "2021-22", "S9"), ("p3", "2021-22", None)],
                                      "practice_code string, financial_year string, sub_area_code string")
    orgs = spark.createDataFrame([("S1", [("Active", "IS PART OF", "Q1")], [])],
                                 "org_code string, rels array<struct<status string, rel_type string, target string>>, succs array<struct<type string, target string>>")
    seen = spark.createDataFrame([("p1", "Q7"), ("p2", "Q2"), ("p8", "Q3")], "practice_code string, region_code string")
    found = practices.complete_bodies(registers, orgs, seen).collect()
    assert sorted(map(tuple, found)) == [("p1", "Q1", "register"), ("p2", "Q2", "appointments"), ("p3", None, None)]


def test_positions_equal_one_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", None]), rnd.choice([0.0, 0.0, 0.0, rnd.random(), None]), i) for i in range(1003)]
    df = spark.createDataFrame(rows, "g string, v double, id int").repartition(5)
    order = [F.desc("v"), F.asc("id")]
    whole = Window.partitionBy("g").orderBy(*order)
    expected = df.select("id", F.row_number().over(whole).alias("p"), F.ntile(7).over(whole).alias("t"))
    found = ranking.ranked(spark, df, order, ["g"]).select("id", F.col("position").alias("p"), ranking.tile(7).alias("t"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    third = ranking.ranked(spark, df, [F.asc("id")]).filter(ranking.every(3, 2))
    assert sorted(r["id"] for r in third.collect()) == list(range(1, 1003, 3))
    assert ranking.ranked(spark, df.limit(0), order, ["g"]).count() == 0
