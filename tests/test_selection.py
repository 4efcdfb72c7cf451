"""The first k rows without sorting them all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import ranking
from quarry.operators.ratings import split_exact


@pytest.mark.parametrize("last_rows", [1, 50, 10_000])
def test_first_rows_equal_a_sort(spark, monkeypatch, last_rows):
    monkeypatch.setattr(ranking, "LAST_ROWS", last_rows)
    # a third of the rows has the same number, so that the other column decides
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 77777777, pmod(xxhash64(id), 1 << 30)) as h", "concat('k', id) as name").checkpoint()
    ordered = [r.name for r in df.orderBy("h", "name").collect()]
    for k in (0, 1, 700, 1234, 2999, 3000):
        found = {r.name for r in df.where(ranking.among_first(df, "h", 30, ["name"], k)).collect()}
        assert found == set(ordered[:k])


def test_split_plan_moves_no_rows(spark):
    df = spark.range(1000).selectExpr("cast(id as int) as a", "id as b").checkpoint()
    split = split_exact(df, ["a", "b"], 0.9, 3)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    assert split.where(F.col("split") == "train").count() == 900
