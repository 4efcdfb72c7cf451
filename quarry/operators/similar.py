"""Items that the same users judge alike: cosine similarity of scores, each user's mean taken off.

For two items the sums run over the users who scored both. Items are dealt out in blocks, and the block of
the one with fewer ratings adds up the pair. A block gets the lists of those users only who scored one of its
items, so the work grows with the pairs in users' lists, not with all pairs of items. And as few items have
more ratings than a very popular one, that one has few pairs of its own to add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import dense_index
from quarry.session import checkpoint_root, ship_package

#: Items in a block, and ratings of second items that are added up at once.
BLOCK_ITEMS, SLICE_RATINGS = 1024, 1_000_000

SUMS = ["users", "product", "left", "right"]


def lists_by_block(lists: DataFrame, blocks: int) -> DataFrame:
    """Each user's list (items, scores) for every block that has one of its items, from the first such item on.

    Block b is partition b: dealt by hash, some tasks would hold several blocks and others none."""
    places = lists.withColumn("places", F.transform("items", lambda i: i % blocks))
    sent = places.select("*", F.explode(F.array_distinct("places")).alias("block"))
    first = F.array_position("places", F.col("block")).cast("int")
    return (sent.select("block", *[F.slice(c, first, F.size(c)).alias(c) for c in ("items", "scores")])
            .where(F.size("items") > 1).repartitionById(blocks, "block"))


def _pairs(batch: pa.RecordBatch, blocks: int, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each item of the block with every later one of the same list: the pair as a number, and what it adds to SUMS."""
    lists = batch.column("items")
    items, scores = lists.flatten().to_numpy().astype(np.int64), batch.column("scores").flatten().to_numpy()
    edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    row = np.repeat(np.arange(len(lists)), np.diff(edges))
    own = np.flatnonzero(items % blocks == batch.column("block").to_numpy()[row])
    later = edges[row[own] + 1] - own - 1
    slices = np.flatnonzero(np.diff(np.cumsum(later) // SLICE_RATINGS)) + 1
    for some, sizes in zip(np.split(own, slices), np.split(later, slices)):
        i = np.repeat(some, sizes)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x, y = scores[i], scores[j]
        yield items[i] * count + items[j], np.stack([np.ones(len(i)), x * y, x * x, y * y])


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The same with each pair once."""
    pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return pairs, np.stack([np.bincount(at, np.concatenate(s), len(pairs)) for s in zip(*(sums for _, sums in parts))])


def similar_items(pairs: DataFrame, n: int = 6, least_users: int = 5) -> DataFrame:
    """The n most similar products of each product, from one score per (user_id, product_id).

    Product pairs with fewer than `least_users` common users, or without any spread among them, don't
    count. Ranks compare similarities rounded to 9 decimals, then product ids.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    raters = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("raters"))
    names = dense_index(pairs.select("product_id").distinct(), ["product_id"], "item", start=0).checkpoint()
    count = names.count()
    blocks = max(-(-count // BLOCK_ITEMS), 1)
    rated = F.struct("raters", F.col("item").cast("int").alias("item"), "score")
    # other ratings (no product, or one with too few raters for any pair) count for their user's mean alone
    listed = F.when(F.col("raters") >= least_users, rated)
    lists = (pairs.where(F.col("user_id").isNotNull()).join(names.join(raters, "product_id"), "product_id", "left")
             .groupBy("user_id").agg(F.sort_array(F.collect_list(listed)).alias("r"), F.avg("score").alias("mean"))
             .select(F.col("r.item").alias("items"), F.transform("r.score", lambda score: score - F.col("mean")).alias("scores")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting, most = [], 0, SLICE_RATINGS
        for batch in batches:
            for part in _pairs(batch, blocks, count):
                parts.append(part)
                waiting += len(part[0])
                if waiting > most:
                    parts = [_add_up(parts)]
                    waiting = len(parts[0][0])
                    most = max(SLICE_RATINGS, 2 * waiting)
        if parts:
            found, sums = _add_up(parts)
            enough = sums[0] >= least_users
            a, b = np.divmod(found[enough], count)
            yield pa.RecordBatch.from_pydict({"a": a.astype(np.int32), "b": b.astype(np.int32)} | dict(zip(SUMS, sums[:, enough])))

    sums = lists_by_block(lists, blocks).mapInArrow(add, "a int, b int, " + ", ".join(f"{c} double" for c in SUMS))
    spread = F.sqrt(F.col("left") * F.col("right"))
    alike = (sums.where(spread >= 1e-9)
             .select("a", "b", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("product") / spread)).alias("similarity"),
                     F.col("users").cast("bigint").alias("common_users")).checkpoint())
    both = alike.union(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity", "common_users"))
    # items are numbered in the order of their ids, so that numbers decide ties as ids would
    order = Window.partitionBy("a").orderBy(F.round("similarity", 9).desc(), "b")
    best = both.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    named = names.select(F.col("item").alias("b"), F.col("product_id").alias("similar_product_id"))
    return (best.join(names.withColumnRenamed("item", "a"), "a").join(named, "b")
            .select("product_id", "rank", "similar_product_id", "similarity", "common_users"))
