"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles. Its sketch has a fixed number of bins. In each round
every shingle is thrown into one bin by that round's hash, and bins that are still empty keep the
least; after as many rounds as there are bins, the rest are filled one by one. So every coordinate
is filled, two sketches agree in a coordinate with the probability of the sets' similarity, and
the share of agreement concentrates as if all shingles had been hashed for each bin, at the cost
of a few passes.

Documents that agree in a whole band of coordinates are compared. First each with the smallest of
its band, which joins most of a group at once; then only pairs that the first comparison left in
different components. A pair must agree well in the whole sketch before its sets are compared,
and a link counts only if the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import text_slices, written
from quarry.llm.textbytes import TextBatch, mix
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Bands of so many coordinates: a pair of similarity 0.75 shares none with a chance of 0.00002.
BANDS, BAND_ROWS = 40, 5
BINS = BANDS * BAND_ROWS
#: Pairs agreeing in a smaller share of the sketch are given up. For a similarity of 0.75 that is
#: six standard deviations away.
LEAST_AGREEMENT = 0.56


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """Sorted fingerprints of each text's distinct shingles of `size` lower-cased words.

    A text with fewer words has them all as one shingle; one without words has none.
    """
    batch = TextBatch.of(texts, lower=True)
    words = batch.words()
    prints, first = words.ngrams(size)
    owners = words.text_of
    parts = np.split(prints, np.searchsorted(owners[first], np.arange(1, len(batch)))) if len(batch) else []
    for n in range(1, size):
        short, at = words.ngrams(n)
        whole = words.counts[owners[at]] == n
        for owner, value in zip(owners[at[whole]].tolist(), short[whole]):
            parts[owner] = np.array([mix(np.array([value + np.uint64(n)]))[0]])
    for part in parts:
        part.sort()
    return [part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) else part for part in parts]


def sketch(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches of non-empty sets, one row of 16-bit coordinates for each."""
    none = ~np.uint64(0)
    filled = np.full(len(sets) * bins, none)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    items, owners = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        if not len(items):
            break
        value = mix(items ^ np.uint64(turn * 0x51ED2701 + 1))
        bin_of = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        place = owners * bins + bin_of
        least = filled if turn == 0 else np.full_like(filled, none)
        np.minimum.at(least, place, value)
        if turn:
            empty = filled == none
            filled[empty] = least[empty]
        open_rows = (filled.reshape(-1, bins) == none).any(axis=1)
        keep = open_rows[owners]
        if not keep.all():  # go on with the sets that have empty bins
            items, owners = items[keep], owners[keep]
    return (mix(filled) >> np.uint64(48)).astype("<u2").reshape(-1, bins)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, two fingerprints of the whole set, and its sketch (null if empty)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(batch.column("text").to_pylist())
            full = [i for i, s in enumerate(sets) if len(s)]
            rows: list[bytes | None] = [None] * len(sets)
            for i, row in zip(full, sketch([sets[i] for i in full])):
                rows[i] = row.tobytes()
            prints = [[int(mix(s + np.uint64(k)).sum().view(np.int64)) if len(s) else 0 for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_print": batch.column("text_print"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "print1": pa.array(prints[0], pa.int64()), "print2": pa.array(prints[1], pa.int64()),
                "sketch": pa.array(rows, pa.binary())})

    return docs.mapInArrow(measure, "doc_id long, text_print long, n_shingles long, print1 long, print2 long, sketch binary")


def _promising(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches agree well enough."""

    @F.pandas_udf("double")
    def agreement(one: pd.Series, other: pd.Series) -> pd.Series:
        if not len(one):
            return pd.Series([], dtype="float64")
        x, y = (np.frombuffer(b"".join(s), dtype="<u2").reshape(len(s), -1) for s in (one, other))
        return pd.Series((x == y).mean(axis=1))

    left = sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    right = sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))
    return (pairs.join(left, "a").join(right, "b").filter(agreement("sketch_a", "sketch_b") >= LEAST_AGREEMENT)
            .select("a", "b"))


#: Shingles of the documents in a tile; each document counts as 100 more, for its sketch.
TILE_SHINGLES = 400_000


def _shingles(texts: DataFrame) -> DataFrame:
    """The shingle set of each text (node, text) that has one, as sorted 64-bit fingerprints."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            sets = shingle_sets(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"node": batch.column("node"),
                                              "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return texts.mapInArrow(measure, "node long, shingles binary").filter("length(shingles) > 0")


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other non-empty sets have at least `percent` of the union with `one` in common."""
    sizes = np.array([len(s) for s in others])
    items = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, items), len(one) - 1)] == items
    common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(one) + sizes - common)


def _links_across(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different components of a band, as few as keep them joined.

    `members` holds band, key, weight (of the key's members), node, component, sketch and
    shingles. Pairs are compared as arrays and never become rows; a pair is compared in the first
    band that it shares. A band with much to compare is cut into tiles, and every two of its tiles
    meet in a group of their own.
    """
    tiles = F.ceil(F.col("weight") / TILE_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    tiled = (members.select("band", "key", "node", "component", "sketch", "shingles", own.alias("own"),
                            F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(key, rows):
        band, _, low, high = (k.as_py() for k in key)
        names, groups, own = (rows.column(c).to_numpy().copy() for c in ("node", "component", "own"))
        table = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype="<u2").reshape(len(names), -1)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("shingles").to_pylist()]
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        links = []
        for i in left.tolist():
            others = right[(groups[right] != groups[i]) & ((low != high) | (right > i))]
            same = table[others] == table[i]
            good = same.sum(axis=1) >= LEAST_AGREEMENT * BINS
            first = same[good].reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)
            others = others[good][first == band]
            if not len(others):
                continue
            for j in others[_similar(sets[i], [sets[j] for j in others], percent)].tolist():
                if groups[j] != groups[i]:
                    links.append((names[i], names[j]))
                    groups[groups == groups[j]] = groups[i]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return tiled.groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least `percent` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", 1 << 20):
            ones, others = (shingle_sets(batch.column(c).to_pylist()) for c in ("text_a", "text_b"))
            linked = []
            for x, y in zip(ones, others):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long"))


def _judged(docs: DataFrame, percent: int) -> DataFrame:
    """What near_duplicates returns, and text_print, which tells rows with the same doc_id apart."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       text_print(F.col("text")).alias("text_print"))
    measured = written(_sketches(rows), "sketches")
    sets = ["n_shingles", "print1", "print2"]
    # equal sets form a class, a node of the graph, which its smallest doc_id and text stand for
    classes = written(measured.filter("n_shingles > 0 and doc_id is not null").groupBy(*sets)
                      .agg(F.min(F.struct("doc_id", "text_print")).alias("first"), F.count(F.lit(1)).alias("members"))
                      .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    firsts = (measured.join(classes.select("node", "first", *sets), [*sets])
              .filter("doc_id = first.doc_id and text_print = first.text_print")
              .select("node", "n_shingles", "sketch").dropDuplicates(["node"]))

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    width = 2 * BAND_ROWS
    banded = firsts.select("node", "n_shingles", "sketch", band.alias("band")).select(
        "node", "n_shingles", "band", F.xxhash64("band", F.substring("sketch", F.col("band") * width + 1, F.lit(width))).alias("key"))
    shared = (banded.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("members"))
              .filter("members > 1").select("key", "hub"))
    members = written(banded.join(shared, "key"), "band-members")
    candidates = members.select("node").distinct()
    named = classes.join(candidates, "node", "left_semi").select("node", "first.*")
    texts = written(rows.join(named, ["doc_id", "text_print"]).select("node", "text"), "candidate-texts")
    sketches = written(firsts.drop("n_shingles").join(candidates, "node", "left_semi"), "candidate-sketches")

    stars = members.filter("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_confirmed(_promising(stars, sketches), texts, percent), "links")
    joined = connected_components(links).withColumnRenamed("id", "node")

    placed = (members.join(joined, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.sum(F.col("n_shingles") + 100).alias("weight"))
             .filter("low != high").select("band", "key", "weight"))
    apart = written(placed.drop("n_shingles").join(mixed, ["band", "key"]), "mixed-bands")
    shingles = _shingles(texts.join(apart.select("node").distinct(), "node", "left_semi"))
    more = written(_links_across(apart.join(sketches.join(shingles, "node"), "node"), percent), "links")
    components = connected_components(links.union(more)).withColumnRenamed("id", "node")

    linked = written(classes.join(components, "node").select("component", "first", *sets), "linked-classes")
    roots = linked.groupBy("component").agg(F.min("first").alias("root"))
    grouped = written(linked.join(roots, "component").select(*sets, "root").union(
        classes.filter("members > 1").join(components, "node", "left_anti").select(*sets, "first")), "rooted-classes")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root.doc_id", "doc_id"))
    return (measured.select("doc_id", "text_print", *sets).join(grouped, sets, "left")
            .select("doc_id", "text_print", "n_shingles", component.alias("component_id"), F.expr(
                "doc_id is null or root is null or (doc_id = root.doc_id and text_print = root.text_print)").alias("kept")))


def text_print(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Component of every document (doc_id, text) under links of at least `percent` similarity.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept
    (whether that is the document itself). Texts without words, null among them, have an empty set
    and link with nothing. Different texts with the same doc_id are documents of their own; rows
    that repeat both should be removed first, as they are kept or dropped together. Of rows with a
    null doc_id each is kept and linked with nothing. Other columns are ignored.
    """
    return _judged(docs, percent).drop("text_print")


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of `docs` left when of each group of near-duplicates the smallest doc_id stays."""
    dropped = (_judged(docs, percent).filter("not kept")
               .select(F.col("doc_id").alias("_dropped"), F.col("text_print").alias("_print")).distinct())
    same = (docs["doc_id"].cast("long") == F.col("_dropped")) & (text_print(docs["text"]) == F.col("_print"))
    return docs.join(dropped, same, "left_anti").select(*docs.columns)


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
