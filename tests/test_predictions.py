"""Prediction tables and training orders (the sf0.1 tables carry annual rows)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import modelling


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


def test_training_order(spark, tables):
    rows = spark.createDataFrame([(f"Q{i:03}", y) for i in range(150) for y in range(2015, 2022)], "org string, year int")
    first, again, other = (modelling.shuffled_rows(spark, df, seed).toPandas().sort_values("position")
                           for df, seed in ((rows, 1), (rows.repartition(7, "year").orderBy(F.desc("org")), 1), (rows, 2)))
    assert list(first["position"]) == list(range(1, 1051)) and first.values.tolist() == again.values.tolist()
    assert first.values.tolist() != other.values.tolist()
    tail = first[first["is_last_year"]]
    assert list(tail["org"]) == sorted(tail["org"]) and set(tail["position"]) == set(range(901, 1051)) and set(tail["year"]) == {2021}
    head = first[~first["is_last_year"]]
    for column in (head["year"], head["org"].str[1:].astype(int)):
        assert abs(np.corrcoef(head["position"], column.rank())[0, 1]) <= 4 / np.sqrt(len(head))
    assert modelling.training_order(spark, tables).filter("is_last_year").count() > 0
    assert modelling.shuffled_rows(spark, rows.limit(0), 1).count() == 0
