"""Top products of all users against a plain search, with ties, and how many pairs are scored."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import ratings as R
from quarry.plans import ratings

SCHEMA = "kind string, index int, features array<double>"


def plain(rows, n):
    users, items = ([(i, f) for k, i, f in rows if k == kind] for kind in ("user", "item"))
    out = set()
    for u, x in users:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in items)
        out |= {(u, place + 1, i, -s) for place, (s, i) in enumerate(scored[:n])}
    return out


@pytest.mark.parametrize("block_rows", [7, 64, 1000])
def test_equal_to_plain_search(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [("user", i, [rng.randint(-3, 3) / 4 for _ in range(4)]) for i in range(70)]
    rows += [("item", i, [rng.randint(-3, 3) / 4 * (1 + i % 5) for _ in range(4)]) for i in range(150)]
    rng.shuffle(rows)
    found = R.top_n_all_users(spark.createDataFrame(rows, SCHEMA), n=6, block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == plain(rows, 6)


def test_settled_lists_are_not_ranked_again(spark):
    """Users whom no further block can give a better item are not sent to the ranking with the others."""
    rows = [("user", 1, [1.0]), ("user", 2, [-1.0])] + [("item", i, [float(i)]) for i in range(1, 9)]
    found = R.top_n_all_users(spark.createDataFrame(rows, SCHEMA), n=2, block_rows=4)
    assert {tuple(r) for r in found.collect()} == plain(rows, 2)
    settled, ranked = (str(found._jdf.queryExecution().optimizedPlan().children().apply(i)) for i in range(2))
    assert "Window" in ranked and "Window" not in settled


def test_rows_of_one_user_share_a_list(spark):
    rows = [("user", 1, [1.0]), ("user", 1, [2.0]), ("user", None, [1.0])] + [("item", i, [float(i)]) for i in range(1, 5)]
    found = R.top_n_all_users(spark.createDataFrame(rows, SCHEMA), n=3).collect()
    assert {tuple(r) for r in found} == {(1, 1, 4, 8.0), (1, 2, 3, 6.0), (1, 3, 2, 4.0), (None, 1, 4, 4.0), (None, 2, 3, 3.0), (None, 3, 2, 2.0)}


def test_fewer_items_than_asked_for(spark):
    rows = [("user", 1, [1.0]), ("user", 2, [-1.0]), ("item", 5, [2.0]), ("item", 6, [3.0])]
    assert {tuple(r) for r in R.top_n_all_users(spark.createDataFrame(rows, SCHEMA), n=6, block_rows=1).collect()} == plain(rows, 6)
    assert R.top_n_all_users(spark.createDataFrame(rows[:2], SCHEMA)).isEmpty()


def test_most_pairs_are_never_scored(spark, sf001):
    factors, _ = R.standin_factors(ratings.encoded_ratings(spark, sf001))
    users = factors.where("kind = 'user'").select(F.col("index").alias("user"), "features")
    index = R.ItemIndex.of(factors, 16)
    assert len(index.low) > 20
    needed = R.first_candidates(users, index, 6).agg(F.avg(F.size("blocks"))).first()[0]
    assert needed < 0.1 * len(index.low)


def test_equal_scores_take_little_memory():
    users, items = np.ones((2048, 3)), np.ones((2048, 3))
    tracemalloc.start()
    rows, names, scores = R._best(users, np.arange(2048), items, 6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert rows.tolist() == np.repeat(np.arange(2048), 6).tolist() and names.tolist() == list(range(6)) * 2048 and set(scores) == {3.0}
