"""Mix document sources to target weights, dealt out to shards without a global shuffle.

Which documents a source repeats or leaves out is drawn at random, and the last few of them are
exchanged so that its words meet the target. Every source is then cut into blocks of documents. How
many blocks of each source a shard gets is drawn from a splitting tree: the quotas of a range of
shards are split in two by a multivariate hypergeometric draw, again and again, until each shard has
exact whole quotas. A source's blocks are then handed out in permuted order, so no two shards share
one, and a shard only shuffles its own documents. Every draw is a function of the seed and the node of the tree, so any task can
follow the tree by itself, and reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
WORDS = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: list[float], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the total of `sizes` by weight; no share exceeds `most` times its size.

    What a capped source can't take is shared among the others by weight, until none is above.
    """
    targets, capped = [0.0] * len(sizes), [s == 0 for s in sizes]
    total = float(sum(sizes))
    while not all(capped):
        left = total - sum(t for t, c in zip(targets, capped) if c)
        weight = sum(w for w, c in zip(weights, capped) if not c)
        over = [i for i, c in enumerate(capped) if not c and left * weights[i] / weight > most * sizes[i]]
        for i in over:
            targets[i], capped[i] = most * sizes[i], True
        if not over:
            return [t if c else left * w / weight for t, c, w in zip(targets, capped, weights)]
    return targets


@lru_cache(maxsize=1 << 16)
def _split(seed: int, low: int, high: int, quotas: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Quotas of the lower and the upper half of the shards from `low` to `high`."""
    middle = (low + high) // 2
    total = sum(quotas)
    draws = total * (middle - low) // (high - low)
    random = np.random.default_rng([seed, low, high])
    left = random.multivariate_hypergeometric(quotas, draws, method="marginals") if total else np.zeros(len(quotas), int)
    return tuple(left.tolist()), tuple((np.array(quotas) - left).tolist())


@lru_cache(maxsize=1 << 20)
def shard_of(seed: int, shards: int, quotas: tuple[int, ...], source: int, rank: int) -> int:
    """The shard that gets the block with this rank in its source's permuted order."""
    low, high = 0, shards
    while high - low > 1:
        left, right = _split(seed, low, high, quotas)
        if rank < left[source]:
            high, quotas = (low + high) // 2, left
        else:
            rank -= left[source]
            low, quotas = (low + high) // 2, right
    return low


#: A row's key has 63 bits: a draw from its doc_id and text, and 20 bits that tell repeated rows apart.
KEY_BITS, PLACE_BITS = 63, 20
#: How many bits of the key each pass over the sums settles.
STEP_BITS = 12


def row_keys(seed: int) -> Column:
    """A random place for every row. Only among rows that repeat doc_id and text does it depend on
    where a row stands in its table."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), PLACE_BITS + 1)
    place = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return F.shiftleft(draw, PLACE_BITS).bitwiseOR(place)


#: Documents around a source's limit that are exchanged to meet its target, on each side.
AROUND = 10


def fill(keys: np.ndarray, sizes: np.ndarray, taken: np.ndarray, missing: float) -> tuple[int, list[int], list[int], float]:
    """Take documents in the order of their keys while they fit, then exchange some around the limit.

    `taken` marks documents that are taken already. Returns the key from which on documents are left
    out, the keys of those taken all the same, of earlier ones left out, and the words still missing.
    All choices among the 2 * AROUND documents nearest to the limit are compared; the closest sum wins.
    """
    order = np.argsort(keys)
    keys, sizes, taken = keys[order], sizes[order], taken[order]
    first = int(taken.sum())
    limit = first + int(np.searchsorted(np.cumsum(sizes[first:]), missing, side="right"))
    missing -= sizes[first:limit].sum()
    cut = int(keys[limit]) if limit < len(keys) else (1 << KEY_BITS) - 1
    low, high = max(limit - AROUND, 0), limit + AROUND
    sums = np.zeros(1)
    for size in sizes[low:high]:
        sums = np.concatenate([sums, sums + size])
    wanted = missing + sizes[low:limit].sum()
    best = int(np.abs(sums - wanted).argmin())
    chosen = (best >> np.arange(len(sizes[low:high]))) & 1 == 1
    first_ones = np.arange(low, low + len(chosen)) < limit
    around = keys[low:high]
    return cut, around[chosen & ~first_ones].tolist(), around[~chosen & first_ones].tolist(), float(wanted - sums[best])


def _one_round(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """For each source the `cut` below which rows are taken, `more` and `less` beside it, and what is missing then.

    `rows` has source, key and size; `needs` source and missing, less than the source's rows have.
    Sums over ever finer bins of keys narrow the limit down, so no source is sorted as a whole.
    """
    state = needs.select("source", F.lit(0).cast("long").alias("start"), F.col("missing").cast("double").alias("missing"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    for shift in range(KEY_BITS - STEP_BITS, 0, -STEP_BITS):
        inside = (rows.join(state, "source").filter(F.col("key") >= F.col("start"))
                  .filter(F.shiftright("key", shift + STEP_BITS) == F.shiftright("start", shift + STEP_BITS)))
        bins = (inside.groupBy("source", "start", "missing", F.shiftright("key", shift).alias("bin"))
                .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("crowd"))
                .withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0))))
        state = written(bins.filter("earlier <= missing and missing < earlier + words").select(
            "source", F.shiftleft("bin", shift).alias("start"), (F.col("missing") - F.col("earlier")).alias("missing"), "crowd"),
            "mix-limits")
        if (state.agg(F.max("crowd")).first()[0] or 0) <= AROUND:
            break
    near = rows.join(state, "source").withColumn("taken", F.col("key") < F.col("start"))
    outward = Window.partitionBy("source", "taken").orderBy(F.when(F.col("taken"), -F.col("key")).otherwise(F.col("key")))
    near = near.withColumn("place", F.row_number().over(outward)).filter(F.col("place") <= 2 * AROUND)

    def choose(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, sizes, taken = (table.column(c).to_numpy() for c in ("key", "size", "taken"))
        cut, more, less, missing = fill(keys, sizes, taken, table.column("missing")[0].as_py())
        return pa.table({"source": pa.array([key[0].as_py()], pa.int32()), "cut": pa.array([cut], pa.int64()),
                         "more": pa.array([more], pa.list_(pa.int64())), "less": pa.array([less], pa.list_(pa.int64())),
                         "missing": [missing]})

    return near.groupBy("source").applyInArrow(choose, "source int, cut long, more array<long>, less array<long>, missing double")


def named_by(field: str) -> Column:
    """Whether a list of the row's rules names its key."""
    return F.exists("rules", lambda r: F.array_contains(r[field], F.col("key")))


def in_part() -> Column:
    """Whether a row (key, size) is in the part of its source that its `rules` describe."""
    covered = F.exists("rules", lambda r: (F.col("key") < r["cut"]) & (F.col("size") <= r["most"]))
    return F.coalesce(named_by("more") | (covered & ~named_by("less")), F.lit(False))


RULES = "source int, rules array<struct<cut: long, most: long, more: array<long>, less: array<long>>>"


def choose_parts(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """Rules (source, rules) for the rows of each source that come nearest to the `missing` words.

    A document that doesn't fit is passed over, and the rest is filled up with shorter ones, until
    no document that is left would fit.
    """
    rules = rows.sparkSession.createDataFrame([], RULES)
    left, needs, rounds = rows, needs.withColumn("most", F.lit(1 << 62)), None
    while not needs.isEmpty():
        limits = needs.select("source", "most")
        found = written(_one_round(left.join(limits, "source").filter("size <= most").drop("most"), needs).join(limits, "source"), "mix-rules")
        rounds = found if rounds is None else rounds.union(found)
        rules = rounds.groupBy("source").agg(F.collect_list(F.struct("cut", "most", "more", "less")).alias("rules"))
        left = (rows.join(found.filter("missing >= 1").select("source", "missing"), "source").join(rules, "source")
                .filter(~in_part() & ~named_by("less")).select("source", "key", "size", "missing"))
        fits = left.filter("size <= missing").groupBy("source", "missing").agg(F.sum("size").alias("words"))
        left = left.drop("missing")
        # where all that fits is too little, all of it is wanted
        needs = written(fits.select("source", F.least("missing", F.col("words") - 0.5).alias("missing"),
                                    F.floor("missing").alias("most")), "mix-needs")
    return rules


#: Blocks that a shard gets, on average.
SHARD_BLOCKS = 64
#: Sources with quotas of their own in the splitting tree; the smaller ones share the last quota.
STRATA = 256


@dataclass
class Stratum:
    """Blocks of a source (or of all small ones): `whole` passes of `blocks`, and `part` for a partial one."""

    blocks: int
    whole: int
    part: int

    def rank(self, key: int, turn: int) -> int:
        """Place of the row's block in the order in which blocks are handed out."""
        block = key * self.blocks >> KEY_BITS
        if turn < self.whole:  # each pass permutes the blocks anew
            return turn * self.blocks + (block * 2_147_483_647 + turn * 977) % self.blocks
        return self.whole * self.blocks + key % self.part


def plan_mix(docs: DataFrame, carry: list[str], shards: int, weights: tuple[float, ...] = WEIGHTS,
             most: float = 3.0, seed: int = 7) -> DataFrame:
    """What a mix takes of every document (doc_id, text, source), one row for each.

    A document's size is its number of words. The sources, ordered by code point with null last,
    share the total size by `weights`; none gets more than `most` times its own size. A source is
    taken in whole passes plus a part of it that brings its words as near to the target as its
    documents allow, so a document is repeated at most `most` times. Returns `document` (a struct of
    the columns in `carry`), key (the row's own number), size, source_size, target and shards (where
    its copies go). Null texts have no words; rows with null or repeated doc_ids are documents of
    their own. `docs` must be a stored table, as it is read twice. The sources are listed on the
    driver, one row for each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("document"),
                       F.col("source").cast("string").alias("_name"), size.alias("size"), row_keys(seed).alias("key"))
    measured = written(rows.select("_name", "size", "key"), "document-sizes")
    totals = measured.groupBy("_name").agg(F.sum("size").alias("words")).collect()  # a row for each source
    totals.sort(key=lambda r: (r["_name"] is None, r["_name"] or ""))
    sizes = [r["words"] for r in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    passes = [min(int(t / s + 1e-9), int(most)) if s else 0 for t, s in zip(targets, sizes)]
    needs = [max(t - p * s, 0.0) for t, p, s in zip(targets, passes, sizes)]

    large = np.argsort([-s for s in sizes], kind="stable")[:STRATA - 1].tolist()
    stratum_of = {source: i for i, source in enumerate(large)}
    total = max(sum(sizes), 1)

    def blocks(words: float) -> int:
        return max(round(SHARD_BLOCKS * shards * words / total), 1)

    strata = [Stratum(blocks(sizes[i]), passes[i], max(round(blocks(sizes[i]) * needs[i] / max(sizes[i], 1)), 1)) for i in large]
    if len(sizes) > len(large):
        strata.append(Stratum(blocks(sum(sizes) - sum(sizes[i] for i in large)), int(most) + 1, 1))
    quotas = tuple(s.whole * s.blocks + s.part for s in strata)

    sources = written(spark.createDataFrame(
        [(i, r["_name"], s, t, p, n, stratum_of.get(i, len(large)))
         for i, (r, s, t, p, n) in enumerate(zip(totals, sizes, targets, passes, needs))],
        "source int, _name string, source_size long, target double, _passes int, missing double, _stratum int"), "mix-sources")
    named = sources.withColumnRenamed("_name", "_named")
    parts = choose_parts(measured.filter("size > 0").join(named, F.col("_name").eqNullSafe(F.col("_named")))
                         .filter("missing > 0").select("source", "key", "size"),
                         sources.filter("missing > 0").select("source", "missing"))

    @F.pandas_udf("array<int>")
    def shards_of(stratum: pd.Series, key: pd.Series, copies: pd.Series) -> pd.Series:
        return pd.Series([[shard_of(seed, shards, quotas, s, strata[s].rank(k, turn)) for turn in range(c)]
                          for s, k, c in zip(stratum.tolist(), key.tolist(), copies.tolist())], dtype=object)

    shards_of = shards_of.asNondeterministic()  # or a filter on its result would run it a second time
    ruled = named.join(parts, "source", "left")
    return (rows.join(ruled, F.col("_name").eqNullSafe(F.col("_named")))
            .withColumn("_copies", F.col("_passes") + in_part().cast("int"))
            .select("document", "key", "size", "source_size", "target", shards_of("_stratum", "key", "_copies").alias("shards")))


def _dealt(planned: DataFrame, shards: int, seed: int) -> DataFrame:
    """Every copy that the plan takes, in its shard and in random order there."""
    copies = planned.select("document", "key", "size", F.posexplode("shards").alias("_copy", "_shard"))
    return (copies.repartitionById(shards, F.col("_shard")).sortWithinPartitions(F.xxhash64(F.lit(seed), "_copy", "key"))
            .select("document", "key", "size"))


def mix_documents(docs: DataFrame, shards: int, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of `docs`, repeated or left out as planned, shuffled inside each shard."""
    planned = plan_mix(docs, docs.columns, shards, weights, most, seed)
    return _dealt(planned, shards, seed).select("document.*")


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents into 64 shards, and count from the stored mix what it took of each."""
    docs = read_table(spark, folder, "documents")
    planned = plan_mix(docs, docs.columns, shards=64)
    mix = written(_dealt(planned, 64, 7), "mix")
    taken = mix.groupBy("key", F.col("document.doc_id").alias("_id")).agg(F.sum("size").alias("taken"))
    listed = planned.select("key", "document.doc_id", "size", "source_size", "target")
    return (listed.join(taken.withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
