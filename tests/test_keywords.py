"""Keywords of groups with many texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.operators import keywords


def test_tasks_follow_the_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(keywords, "TASK_TEXTS", 10)
    texts = spark.createDataFrame([(f"g{i % 20}", f"Shared word{i % 20}") for i in range(1000)], "g string, t string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert keywords.text_tasks(texts) == 100
    found = keywords.keywords(texts, "g", "t").collect()
    assert sorted((r.g, r.word, r.occurrences) for r in found) == sorted((f"g{i}", f"word{i}", 50) for i in range(20))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_equal_to_plain_counts(spark, monkeypatch):
    """With a large group, missing groups and texts, repeated texts, and rare words beyond the common ones."""
    monkeypatch.setattr(keywords, "COMMON_WORDS", 7)
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 6 + [None, "a", "b", "c", ""]), " ".join(f"w{min(int(rng.expovariate(0.1)), 60)}" for _ in range(6))) for _ in range(400)]
    rows += [("a", None), ("b", ""), ("wordless", "!?"), *rows[:5]]
    occurrences = defaultdict(Counter)
    for group, text in rows:
        occurrences[group].update((text or "").replace("!?", "").split())
    spread = Counter(word for words in occurrences.values() for word in words)
    groups = sum(1 for words in occurrences.values() if words)
    expected = set()
    for group, words in occurrences.items():
        weights = {w: n * math.log(groups / spread[w]) for w, n in words.items() if spread[w] < groups}
        best = sorted(weights, key=lambda w: (-round(weights[w], 6), w))[:4]
        expected |= {(group, place + 1, w, words[w], spread[w], round(weights[w], 6)) for place, w in enumerate(best)}
    found = keywords.keywords(spark.createDataFrame(rows, "g string, t string"), "g", "t", n=4).collect()
    assert {(*r[:5], round(r.weight, 6)) for r in found} == expected and len(found) == len(expected) > 12


def test_counts_of_a_group_meet_unless_it_is_large(spark):
    texts = [(f"g{i % 50}", f"one two {i}") for i in range(500)] + [("hot", f"one two {i}") for i in range(400)]
    counts = keywords.word_counts(spark.createDataFrame(texts, "g string, t string"), "g", "t", 8).withColumn("task", F.spark_partition_id())
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows in one task
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        tasks = {r.g: r.n for r in counts.groupBy("g").agg(F.count_distinct("task").alias("n")).collect()}
    finally:
        spark.conf.set(joined, before)
    assert tasks.pop("hot") > 1 and set(tasks.values()) == {1}


def test_rows_of_common_words_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(keywords, "COMMON_WORDS", 1)
    counts = spark.createDataFrame([(f"g{i}", w) for i in range(100) for w in ("shared", f"own{i}")], "g string, word string").repartition(5, "g")
    counts = counts.withColumn("before", F.spark_partition_id()).checkpoint()
    found = keywords.with_groups(counts).withColumn("after", F.spark_partition_id()).collect()
    assert sorted((r.g, r.word, r.groups) for r in found) == sorted((r.g, r.word, 100 if r.word == "shared" else 1) for r in counts.collect())
    assert all(r.before == r.after for r in found if r.word == "shared")
