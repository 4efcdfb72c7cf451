"""Rating records: deduplication, dense ids, exact splits, factor scoring and metrics.

Reviews are heavily skewed (one product can hold a tenth of all rows), so every per-key
step is an aggregation with map-side partial aggregation rather than a collect, and the
joins against per-product tables rely on adaptive execution to split oversized
partitions. Dense ids and exact splits use the distributed numbering and selection in
`quarry.operators.ranking`, never a single-partition window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import HASH_BITS, seeded_hash
from quarry.operators.ranking import among_first, dense_index
from quarry.session import checkpoint_root, ship_package

RATING_COLUMNS = ["review_id", "user_id", "product_id", "score", "review_time"]


def usable_score(score: Column) -> Column:
    """A score is usable when present and between 1 and 5 inclusive (NaN is not)."""
    return score.isNotNull() & ~F.isnan(score) & (score >= 1) & (score <= 5)


def flag_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (redelivered copies are identical) with quality
    'usable' or 'quarantine'. Keys are kept exactly as stored."""
    unique = reviews.select(*RATING_COLUMNS).dropDuplicates(["review_id"])
    quality = F.when(usable_score(F.col("score")), F.lit("usable")).otherwise(F.lit("quarantine"))
    return unique.withColumn("quality", quality)


def dedup_ratings(ratings: DataFrame, user: str = "user_id", item: str = "product_id",
                  value: str = "score") -> DataFrame:
    """Mean score and review count per distinct (user, item), compared exactly as stored."""
    return ratings.groupBy(user, item).agg(F.avg(value).alias("score"),
                                           F.count(F.lit(1)).alias("reviews"))


def user_dictionary(pairs: DataFrame, user: str = "user_id", index: str = "user_index") -> DataFrame:
    """Distinct users numbered 1..U in binary order of the key."""
    return dense_index(pairs.select(user).distinct(), [user], index)


def product_dictionary(pairs: DataFrame, item: str = "product_id", user: str = "user_id",
                       index: str = "product_index") -> DataFrame:
    """Products numbered 1..I by first appearance in the user-sorted list: ordered by the
    smallest user that rated them, then by the product key."""
    firsts = pairs.groupBy(item).agg(F.min(user).alias("first_user"))
    return dense_index(firsts, ["first_user", item], index)


def encode_ratings(pairs: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Replace user and product keys with their dictionary numbers."""
    return (pairs.join(users, "user_id").join(products.select("product_id", "product_index"), "product_id")
            .select("user_index", "product_index", "score"))


def split_exact(df: DataFrame, keys: list[str], fraction: float = 0.9, seed: int = 0) -> DataFrame:
    """Exactly floor(fraction * n) rows become 'train', the rest 'test'.

    The rows with the smallest seeded hash of their keys train (ties by the keys), so the
    draw is a fixed function of the seed and the keys under any partitioning, and each row
    is equally likely to train over seeds. Counts find the limit; no row is moved.
    """
    k = math.floor(fraction * df.count())
    drawn = df.withColumn("_h", seeded_hash(seed, *[F.col(c) for c in keys]))
    first = among_first(drawn, "_h", HASH_BITS, keys, k)
    return drawn.withColumn("split", F.when(first, F.lit("train")).otherwise(F.lit("test"))).drop("_h")


# ---------------------------------------------------------------------------------------
# Factor tables: (kind 'user' | 'item', index, features array<double>)

def standin_factors(encoded: DataFrame) -> tuple[DataFrame, float]:
    """Rank-3 factors whose dot product is m_u + m_p - g; returns (factors, g)."""
    g = encoded.agg(F.avg("score").alias("g")).first()["g"]
    users = encoded.groupBy("user_index").agg(F.avg("score").alias("m")).select(
        F.lit("user").alias("kind"), F.col("user_index").alias("index"),
        F.array(F.col("m"), F.lit(1.0), F.lit(-g)).alias("features"))
    items = encoded.groupBy("product_index").agg(F.avg("score").alias("m")).select(
        F.lit("item").alias("kind"), F.col("product_index").alias("index"),
        F.array(F.lit(1.0), F.col("m"), F.lit(1.0)).alias("features"))
    return users.unionByName(items), g


def dot(a: Column, b: Column) -> Column:
    """Dot product of two array<double> columns, summed left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def predict_pairs(pairs: DataFrame, factors: DataFrame, fallback: float | None) -> DataFrame:
    """Unclipped dot-product predictions; a pair missing a factor row gets `fallback`."""
    users = factors.where(F.col("kind") == "user").select(
        F.col("index").alias("user_index"), F.col("features").alias("_u"))
    items = factors.where(F.col("kind") == "item").select(
        F.col("index").alias("product_index"), F.col("features").alias("_p"))
    joined = pairs.join(users, "user_index", "left").join(items, "product_index", "left")
    prediction = F.coalesce(dot(F.col("_u"), F.col("_p")), F.lit(fallback).cast("double"))
    return joined.withColumn("prediction", prediction).drop("_u", "_p")


def _valid(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def mae_aggregates(actual: str = "score", predicted: str = "prediction") -> list[Column]:
    """pairs, mae and mae_finite over rows where both values are present and not NaN."""
    both = _valid(actual) & _valid(predicted)
    err = F.abs(F.col(actual) - F.col(predicted))
    finite = err < F.lit(float("inf"))
    return [F.count_if(both).alias("pairs"),
            F.avg(F.when(both, err)).alias("mae"),
            F.avg(F.when(both & finite, err)).alias("mae_finite")]


def confusion_aggregates(actual: str = "score", predicted: str = "prediction",
                         like: float = 3.0) -> list[Column]:
    """tp, fp, tn and fn; NaN is excluded explicitly because Spark orders NaN above
    every number, so `NaN >= 3` would count as liked."""
    both = _valid(actual) & _valid(predicted)
    pos_a = F.col(actual) >= F.lit(like)
    pos_p = F.col(predicted) >= F.lit(like)
    return [F.count_if(both & pos_a & pos_p).alias("tp"),
            F.count_if(both & ~pos_a & pos_p).alias("fp"),
            F.count_if(both & ~pos_a & ~pos_p).alias("tn"),
            F.count_if(both & pos_a & ~pos_p).alias("fn")]


def confusion_rates(with_total: bool = True) -> list[Column]:
    """total (optional), accuracy, precision and recall (percent, one decimal) from tp,
    fp, tn and fn."""
    def rate(num: Column, den: Column) -> Column:
        return F.round(F.try_divide(F.lit(100.0) * num, den.cast("double")), 1)

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    rates = [rate(tp + tn, total).alias("accuracy"), rate(tp, tp + fp).alias("precision"),
             rate(tp, tp + fn).alias("recall")]
    return ([total.alias("total")] if with_total else []) + rates


def mae(df: DataFrame, actual: str = "score", predicted: str = "prediction") -> DataFrame:
    return df.agg(*mae_aggregates(actual, predicted))


def confusion(df: DataFrame, actual: str = "score", predicted: str = "prediction",
              like: float = 3.0) -> DataFrame:
    counts = df.agg(*confusion_aggregates(actual, predicted, like))
    return counts.select("tp", "fp", "tn", "fn", *confusion_rates())


# ---------------------------------------------------------------------------------------
# Top-N over all users and items

#: Users that are scored at once with a block of items, which bounds a task's memory even if all scores are equal.
USERS_AT_ONCE = 256


def _best(users: np.ndarray, names: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, items and scores of each user's n best of a block's items, whose names ascend.

    Products are summed term by term, left to right, as the SQL dot product does. Every item that
    scores at least the n-th best of its user is a candidate, so that ties go to the smaller name.
    """
    if len(users) > USERS_AT_ONCE:
        parts = [(at, *_best(users[at:at + USERS_AT_ONCE], names, vectors, n)) for at in range(0, len(users), USERS_AT_ONCE)]
        return tuple(np.concatenate(c) for c in zip(*((at + rows, items, values) for at, rows, items, values in parts)))
    scores = np.zeros((len(users), len(vectors)))
    for j in range(users.shape[1]):
        scores += users[:, j:j + 1] * vectors[:, j]
    keep = min(n, len(vectors))
    least = np.partition(scores, len(vectors) - keep, axis=1)[:, len(vectors) - keep]
    rows, items = np.nonzero(scores >= least[:, None])
    values = scores[rows, items]
    order = np.lexsort((items, -values, rows))
    rows, items, values = rows[order], items[order], values[order]
    first = np.searchsorted(rows, rows)
    kept = np.arange(len(rows)) - first < keep
    return rows[kept], names[items[kept]], values[kept]


@dataclass
class ItemIndex:
    """Items in blocks of falling vector length, and what bounds the scores in each block.

    No item of a block scores more for a user than the block's box (the least and the largest value
    of each feature) or its longest vector allow. Blocks are numbered from 0; `names` and `vectors`
    are the items of block 0, a fixed number.
    """

    items: DataFrame
    low: np.ndarray
    high: np.ndarray
    longest: np.ndarray
    first_name: np.ndarray
    names: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, factors: DataFrame, block_rows: int) -> ItemIndex | None:
        """None if there are no items."""
        length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
        items = factors.where(F.col("kind") == "item").select(F.col("index").alias("item"), "features", length.alias("length"))
        numbered = dense_index(items, [F.col("length").desc(), "item"], "_place", start=0, dtype="bigint")
        items = numbered.select("item", "features", "length", F.floor(F.col("_place") / block_rows).cast("int").alias("block")).checkpoint()
        first = items.where(F.col("block") == 0).orderBy("item").select("item", "features").collect()  # block_rows rows
        if not first:
            return None
        features = [F.col("features")[j] for j in range(len(first[0]["features"]))]
        bounds = (items.groupBy("block").agg(F.array(*[F.min(f) for f in features]).alias("low"), F.array(*[F.max(f) for f in features]).alias("high"),
                                             F.max("length").alias("longest"), F.min("item").alias("first"))
                  .orderBy("block").collect())  # one row for block_rows items
        return cls(items, *(np.array([r[c] for r in bounds]) for c in ("low", "high", "longest", "first")),
                   np.array([r["item"] for r in first]), np.array([r["features"] for r in first]))

    def blocks_needed(self, users: np.ndarray, score: np.ndarray, name: np.ndarray) -> np.ndarray:
        """Which blocks may hold an item that beats each user's n-th best so far, (score, name)."""
        box = np.zeros((len(users), len(self.low)))
        for j in range(users.shape[1]):
            box += np.maximum(users[:, j:j + 1] * self.low[:, j], users[:, j:j + 1] * self.high[:, j])
        reach = np.sqrt(np.square(users).sum(axis=1))[:, None] * self.longest * (1 + 1e-9)
        ties = (box == score[:, None]) & (self.first_name < name[:, None])
        needed = ((box > score[:, None]) | ties) & (reach >= score[:, None])
        needed[:, 0] = False  # the block that gave the n best so far
        return needed


def first_candidates(users: DataFrame, index: ItemIndex, n: int) -> DataFrame:
    """Each user (user, features) with the n best items of block 0, and the `blocks` that may have better ones."""
    shared = users.sparkSession.sparkContext.broadcast((index.low, index.high, index.longest, index.first_name, index.names, index.vectors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ItemIndex(None, *shared.value)
        for batch in batches:
            for part in (batch.slice(at, USERS_AT_ONCE) for at in range(0, batch.num_rows, USERS_AT_ONCE)):
                matrix = part.column("features").flatten().to_numpy().reshape(part.num_rows, -1)
                _, items, scores = _best(matrix, own.names, own.vectors, n)
                items, scores = items.reshape(len(matrix), -1), scores.reshape(len(matrix), -1)
                full = scores.shape[1] == n
                needed = own.blocks_needed(matrix, scores[:, -1] if full else np.full(len(matrix), -np.inf), items[:, -1])
                yield pa.RecordBatch.from_pydict({
                    "user": part.column("user"), "features": part.column("features"), "items": list(items.astype("int32")),
                    "scores": list(scores), "blocks": pa.array([np.flatnonzero(b).astype("int32") for b in needed], pa.list_(pa.int32()))})

    return users.mapInArrow(run, "user int, features array<double>, items array<int>, scores array<double>, blocks array<int>")


def top_n_all_users(factors: DataFrame, n: int = 6, block_rows: int = 2048) -> DataFrame:
    """For every user, the n items with the highest dot-product score (ties by smaller
    item index), items already rated included.

    Items are put in blocks by falling vector length. The first block gives every user n good
    items; then a user only meets the blocks whose bounds allow a better one, so most pairs are
    never scored. No pair table is materialised: a task scores up to `block_rows` users with one
    block of items and keeps n candidates for each. Users whom no other block can give a better item
    have their list from the first; only the others' candidates are brought together and ranked.
    """
    spark = factors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    index = ItemIndex.of(factors, block_rows)
    if index is None:
        return spark.createDataFrame([], "user_index int, rank int, product_index int, prediction double")
    users = factors.where(F.col("kind") == "user").select(F.col("index").alias("user"), "features")
    begun = first_candidates(users, index, n).checkpoint()
    candidates = begun.select(F.col("user").alias("user_index"), "blocks", F.posexplode(F.arrays_zip("items", "scores")).alias("_place", "_pair")).select(
        "user_index", (F.col("_place") + 1).alias("rank"), F.col("_pair.items").alias("product_index"),
        F.col("_pair.scores").alias("prediction"), "blocks")
    repeated = not begun.groupBy("user").count().where(F.col("count") > 1).isEmpty()  # rows of one user share a list
    settled = (F.size("blocks") == 0) & F.lit(not repeated)
    final = candidates.where(settled).drop("blocks")
    unsettled = candidates.where(~settled).select("user_index", "product_index", "prediction")

    waiting = begun.select("user", "features", F.explode("blocks").alias("block"))
    crowds = waiting.groupBy("block").agg(F.count(F.lit(1)).alias("_users"))
    share = F.pmod(F.xxhash64("user"), F.ceil(F.col("_users") / block_rows)).cast("int")
    waiting = waiting.join(crowds, "block").select("block", share.alias("share"), "user", "features")
    shares = waiting.select(F.col("block").alias("sent_block"), F.col("share").alias("sent_share")).distinct()
    sent = shares.join(index.items, F.col("sent_block") == F.col("block")).select("sent_block", "sent_share", "item", F.col("features").alias("vector"))

    def score(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        matrix, vectors = (np.array(t.column(c).combine_chunks().flatten().to_numpy()).reshape(len(t), -1)
                           for t, c in ((users, "features"), (items, "vector")))
        rows, names, scores = _best(matrix, items.column("item").to_numpy(), vectors, n)
        return pa.table({"user_index": users.column("user").to_numpy()[rows], "product_index": names, "prediction": scores})

    more = (waiting.groupBy("block", "share").cogroup(sent.groupBy("sent_block", "sent_share"))
            .applyInArrow(score, "user_index int, product_index int, prediction double"))
    order = Window.partitionBy("user_index").orderBy(F.col("prediction").desc(), F.col("product_index"))
    ranked = unsettled.union(more).withColumn("rank", F.row_number().over(order).cast("int"))
    return final.union(ranked.where(F.col("rank") <= n).select(*final.columns))


def score_items_for_user(factors: DataFrame, user_index: int) -> DataFrame:
    """Every item scored for one user and ranked 1.. by prediction (ties by item index).

    The user's single factor row is read once and used as a literal, so scoring is a
    projection over the item table; the ranking is a distributed dense numbering.
    """
    row = (factors.where((F.col("kind") == "user") & (F.col("index") == user_index))
           .select("features").limit(1).collect())
    spark = factors.sparkSession
    if not row:
        return spark.createDataFrame([], "product_index int, prediction double, rank int")
    vector = F.array(*[F.lit(float(x)) for x in row[0]["features"]])
    items = factors.where(F.col("kind") == "item").select(
        F.col("index").alias("product_index"), dot(vector, F.col("features")).alias("prediction"))
    ranked = dense_index(items, [F.col("prediction").desc(), F.col("product_index")], "rank")
    return ranked.select("product_index", "prediction", "rank")
