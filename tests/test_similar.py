"""Similar products when one reviewer scored everything, in many small blocks."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import similar


def test_equal_to_plain_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_ITEMS", 5)
    monkeypatch.setattr(similar, "SLICE_RATINGS", 60)
    rng = random.Random(6)
    scores = {(f"u{u}", f"p{i:02}"): float(rng.randint(1, 5)) for u in range(25) for i in range(23) if u == 0 or rng.random() < 0.4}
    scores |= {(f"v{u}", "flat"): 3.0 for u in range(9)}
    found = similar.similar_items(spark.createDataFrame([(*k, s) for k, s in scores.items()], "user_id string, product_id string, score double"), n=3)
    own = defaultdict(dict)
    for (u, i), s in scores.items():
        own[u][i] = s
    away = {(u, i): s - np.mean(list(own[u].values())) for (u, i), s in scores.items()}
    expected = {}
    items = sorted({i for _, i in scores})
    for a in items:
        ranked = []
        for b in items:
            users = [u for u in own if a in own[u] and b in own[u]]
            x, y = (np.array([away[u, i] for u in users]) for i in (a, b))
            spread = np.sqrt((x * x).sum() * (y * y).sum()) if users else 0
            if a != b and len(users) >= 5 and spread >= 1e-9:
                ranked.append((-round(x @ y / spread, 9), b, len(users)))
        expected |= {(a, k + 1): (b, -s, n) for k, (s, b, n) in enumerate(sorted(ranked)[:3])}
    rows = {(r.product_id, r.rank): (r.similar_product_id, round(r.similarity, 9), r.common_users) for r in found.collect()}
    assert rows.keys() == expected.keys() and len(rows) > 60
    assert all(rows[k][0] == e[0] and rows[k][2] == e[2] and abs(rows[k][1] - e[1]) < 1e-8 for k, e in expected.items())


def test_only_products_with_common_reviewers_meet(spark):
    lists = spark.range(300).selectExpr("array(int(3 * id), int(3 * id + 1), int(3 * id + 2)) items", "array(1D, 0D, -1D) scores")
    sent = similar.lists_by_block(lists, 90).selectExpr("size(items) size").collect()
    assert len(sent) == 600 and sum(r["size"] for r in sent) == 1500  # three and two of each list, whatever the number of blocks


def test_each_block_has_its_own_task(spark):
    lists = spark.range(300).selectExpr("array(int(3 * id), int(3 * id + 1), int(3 * id + 2)) items", "array(1D, 0D, -1D) scores")
    sent = similar.lists_by_block(lists, 90).select("block", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(sent) == 60 and all(r["block"] == r["task"] for r in sent)  # the last item of a list has no later one


def test_missing_keys_and_rare_products(spark):
    """A score without a product, or for a rare one, moves its user's mean; one without a user does nothing."""
    rows = [(f"u{u}", i, float(1 + (u * k) % 5)) for u in range(6) for k, i in enumerate(("a", "b", "c"), 1)]
    rows += [("u1", None, 5.0), ("u2", "rare", 1.0), (None, "a", 2.0), (None, "b", 4.0)]
    found = similar.similar_items(spark.createDataFrame(rows, "user_id string, product_id string, score double")).collect()
    means = {u: np.mean([s for v, _, s in rows if v == u]) for u, _, _ in rows}
    away = {i: np.array([s - means[u] for u, j, s in rows if j == i and u]) for i in "abc"}
    assert sorted((r.product_id, r.similar_product_id, r.common_users) for r in found) == [(i, j, 6) for i in "abc" for j in "abc" if i != j]
    for r in found:
        x, y = away[r.product_id], away[r.similar_product_id]
        assert abs(r.similarity - x @ y / np.sqrt((x @ x) * (y @ y))) < 1e-9


def test_no_ratings(spark):
    assert similar.similar_items(spark.createDataFrame([], "user_id string, product_id string, score double")).isEmpty()
