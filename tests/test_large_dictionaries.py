"""Vocabularies and category dictionaries of any size: automaton, sparse vectors, and the small forms they equal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import encoding, vocabulary
from quarry.operators.vocabulary import Vocabulary, fit_vocabulary, token_flags
from quarry.plans import listings


@pytest.mark.parametrize("match", ["substring", "exact"])
def test_automaton_finds_what_single_tests_find(spark, monkeypatch, match):
    rng = random.Random(8)
    tokens = sorted({"".join(rng.choices('ab "', k=rng.randint(1, 4))) for _ in range(120)})
    words = Vocabulary(tuple((t, t.strip().replace(" ", "_").replace('"', ""), 9) for t in tokens))
    texts = ["{" + ",".join(rng.choices([*tokens, "zz", ""], k=rng.randint(0, 6))) + "}" for _ in range(300)] + [None, "", "{}", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    plain = [r[0] for r in df.select(token_flags(F.col("a"), words, match)).collect()]
    monkeypatch.setattr(vocabulary, "TESTED_TOKENS", 10)
    assert [r[0] for r in df.select(token_flags(F.col("a"), words, match)).collect()] == plain
    assert sum(map(len, plain)) > 300


def test_fifty_thousand_tokens(spark):
    counts = spark.range(50_000).selectExpr("concat('tok', id, '.') as token", "id + 5 as occurrences")
    words = fit_vocabulary(counts, 5)
    texts = spark.range(2000).selectExpr("id", "concat('{tok', id, '.,tok', id + 40000, '.,other}') as a")
    for row in texts.select("id", token_flags(F.col("a"), words).alias("flags")).collect():
        assert row.flags == sorted([f"tok{row.id}.", f"tok{row.id + 40000}."])


def test_sparse_features_equal_dense_ones(spark, sf001):
    prepared = listings.clean_rows(spark, sf001)
    names = prepared.vocabulary.names
    assert len(set(names)) == len(names)
    dense = listings.listing_features(prepared).rows
    index = encoding.category_index(prepared.clean, listings.CATEGORY_COLUMNS)
    sparse = encoding.sparse_features(dense, listings.FEATURE_NUMBERS, index, listings.CATEGORY_COLUMNS, prepared.vocabulary,
                                      "amenity_flags", ["price"], output="sparse")
    rows = sparse.select("features", "sparse").collect()
    assert len(rows) == dense.count() > 100
    assert all(r.features == r.sparse.toArray().tolist() for r in rows)


def test_column_with_two_hundred_thousand_values(spark):
    df = spark.range(200_000).selectExpr("concat('v', id) as c", "array('x') as flags", "1.5D as n").union(
        spark.createDataFrame([("v7", ["x"], 1.5), (None, [], 1.5)], "c string, flags array<string>, n double"))
    df = df.withColumn("same", F.lit("s"))
    index = encoding.category_index(df.where("c is not null"), ["c", "same"])
    found = encoding.sparse_features(df, ["n"], index, ["c", "same"], Vocabulary((("x", "x", 1),)), "flags", [])
    vectors = {r.c: r.features for r in found.where("c is null or c in ('v7', 'v0')").collect()}
    assert vectors["v7"].size == 200_001 and vectors["v7"][1] == 1.0 and vectors["v0"][2] == 1.0
    assert vectors[None].numNonzeros() == 1
    assert found.count() == 200_002
