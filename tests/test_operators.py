"""Operators on small hand-built tables whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import encoding, profiling
from quarry.operators import ratings as R
from quarry.operators.ranking import dense_index
from quarry.operators.vocabulary import Vocabulary, fit_vocabulary, token_flags, token_frequency


def test_token_counts_over_distinct_texts_and_rows(spark):
    df = spark.createDataFrame([("{TV,Wifi}",), ("{TV,Wifi}",), ('{"Cable TV",Wifi}',), ("{}",), (None,)], "a string")
    distinct = {r["token"]: r["occurrences"] for r in token_frequency(df, "a").collect()}
    assert distinct == {"Wifi": 2, "TV": 1, '"Cable TV"': 1}
    rows = {r["token"]: r["occurrences"] for r in token_frequency(df, "a", over="rows").collect()}
    assert rows == {"Wifi": 3, "TV": 2, '"Cable TV"': 1}


def test_vocabulary_order_and_substring_flags(spark):
    counts = spark.createDataFrame([("Wifi", 5), ("TV", 3), ('"Cable TV"', 3), ("rare", 1)], "token string, occurrences long")
    vocab = fit_vocabulary(counts, 2)
    assert [t for t, _, _ in vocab.tokens] == ['"Cable TV"', "TV", "Wifi"]
    texts = spark.createDataFrame([('{"Cable TV"}',), (None,)], "a string")
    sub = [r[0] for r in texts.select(token_flags(F.col("a"), vocab)).collect()]
    exact = [r[0] for r in texts.select(token_flags(F.col("a"), vocab, match="exact")).collect()]
    assert sub == [["Cable_TV", "TV"], []]
    assert exact == [["Cable_TV"], []]


def test_category_index_frequency_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaaccc"], "c string")
    got = {r["value"]: (r["category_index"], r["one_hot_slot"]) for r in encoding.category_index(df, ["c"]).collect()}
    assert got == {"c": (0, 0), "a": (1, 1), "b": (2, None)}
    dictionaries = encoding.CategoryDictionaries.from_frame(encoding.category_index(df, ["c"]), ["c"])
    vectors = {r["c"]: r["v"] for r in df.select("c", F.array(*dictionaries.one_hot()).alias("v")).distinct().collect()}
    assert vectors == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_index_matches_sorted_order_under_any_partitioning(spark, partitions):
    rng = random.Random(7)
    keys = sorted({rng.choice(["U", "u", "Ü", "U "]) + str(rng.randint(0, 400)) for _ in range(600)} | {"U1", "U1 "})
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(partitions)
    got = {r["k"]: r["i"] for r in dense_index(df, ["k"], "i", partitions=partitions).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_dictionaries_and_dedup(spark):
    df = spark.createDataFrame([("B", "p1", 5.0), ("A", "p2", 4.0), ("A", "p2", 1.0), ("B", "p2", 3.0)],
                               "user_id string, product_id string, score double")
    assert profiling.duplicate_key_count(df, ["user_id", "product_id"]).first()["duplicates"] == 1
    pairs = R.dedup_ratings(df)
    assert {(r[0], r[1]): r[2] for r in pairs.collect()}[("A", "p2")] == 2.5
    users = {r["user_id"]: r["user_index"] for r in R.user_dictionary(pairs).collect()}
    products = {r["product_id"]: r["product_index"] for r in R.product_dictionary(pairs).collect()}
    assert users == {"A": 1, "B": 2} and products == {"p2": 1, "p1": 2}


def test_exact_split_is_exact_and_stable(spark):
    df = spark.createDataFrame([(i, i % 7, 1.0) for i in range(25)], "user_index int, product_index int, score double")
    first = {(r[0], r[1]): r["split"] for r in R.split_exact(df, ["user_index", "product_index"]).collect()}
    again = {(r[0], r[1]): r["split"] for r in R.split_exact(df.repartition(5), ["user_index", "product_index"]).collect()}
    assert sum(v == "train" for v in first.values()) == math.floor(0.9 * 25) == 22
    assert first == again


def test_top_n_ties_break_on_smaller_item(spark):
    factors = spark.createDataFrame([("user", 1, [1.0, 2.0]), ("item", 1, [1.0, 0.0]), ("item", 2, [0.0, 1.0]),
                                     ("item", 3, [2.0, 0.0])], "kind string, index int, features array<double>")
    ranked = [(r["product_index"], r["prediction"]) for r in R.top_n_all_users(factors, 6).orderBy("rank").collect()]
    assert ranked == [(2, 2.0), (3, 2.0), (1, 1.0)]
    one = [(r["product_index"], r["rank"]) for r in R.score_items_for_user(factors, 1).orderBy("rank").collect()]
    assert one == [(2, 1), (3, 2), (1, 3)]
    assert R.score_items_for_user(factors, 42).count() == 0


def test_top_n_many_blocks_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [("user", u, [rng.uniform(-1, 1) for _ in range(3)]) for u in range(1, 40)]
    rows += [("item", i, [rng.choice([0.0, 0.5, 1.0]) for _ in range(3)]) for i in range(1, 60)]
    factors = spark.createDataFrame(rows, "kind string, index int, features array<double>")
    got = {(r[0], r[1]): r[2] for r in R.top_n_all_users(factors, 6, block_rows=7).collect()}
    users = [r for r in rows if r[0] == "user"]
    items = [r for r in rows if r[0] == "item"]
    for _, u, x in users:
        scored = sorted(((0.0 + sum(a * b for a, b in zip(x, y)), i) for _, i, y in items), key=lambda t: (-t[0], t[1]))
        for rank, (_, item) in enumerate(scored[:6], start=1):
            assert got[(u, rank)] == item


def test_metrics_count_each_cell_once_and_skip_nan(spark):
    rows = [(3.0, 3.0), (2.0, 4.0), (1.0, 2.0), (5.0, 2.5), (4.0, float("nan"))]
    df = spark.createDataFrame(rows, "score double, prediction double")
    c = R.confusion(df).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"], c["total"]) == (1, 1, 1, 1, 4)
    assert (c["accuracy"], c["precision"], c["recall"]) == (50.0, 50.0, 50.0)
    assert R.mae(df).first()["mae"] == pytest.approx(1.375)
    with_inf = df.union(spark.createDataFrame([(3.0, float("inf"))], "score double, prediction double"))
    m = R.mae(with_inf).first()
    assert math.isinf(m["mae"]) and m["mae_finite"] == pytest.approx(1.375)
    empty = R.confusion(df.where("false")).first()
    assert empty["accuracy"] is None


def test_probe_rows_repeat_for_each_probe(spark):
    df = spark.createDataFrame([(1, 0.0, 36), (2, 1.0, 2)], "id long, bathrooms double, beds int")
    got = sorted((r["probe"], r["id"]) for r in profiling.probe_rows(
        df, [("bathrooms", 0.0), ("bathrooms", 50.0), ("beds", 36)], ["id"]).collect())
    assert got == [("bathrooms=0", 1), ("beds=36", 1)]


def test_vocabulary_round_trips_through_a_table(spark):
    vocab = Vocabulary((("TV", "TV", 3), ('"Cable TV"', "Cable_TV", 4)))
    assert Vocabulary.from_frame(vocab.to_frame(spark)) == vocab
