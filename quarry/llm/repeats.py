"""Remove passages that already occur in an earlier document, found with suffix arrays.

Every string of `length` bytes must be compared with all others of the corpus, but most occur only
once. So each string is assigned to an anchor, the least hash of the short grams inside it: equal
strings have equal anchors, wherever they stand, and neighbouring strings mostly share one. Anchors
that only one document has are ruled out first. An anchor that very many blocks have, such as a
common phrase or the rim of a notice that stands in most documents, would bring all its surroundings
into one group, so of its strings those that only one document has are ruled out as well. For the
rest, the stretch of text that belongs to an anchor is sent to the anchor's group, whose suffix array
puts equal strings side by side.

Texts are laid out once in a table bucketed by block, and the steps exchange only hashes,
stretches and answers with it. A block sends a stretch that many of its documents have only once.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.suffixes import shares_prefix, two_stage_order
from quarry.llm.tables import new_folder, written
from quarry.llm.textbytes import TextBatch, eight_bytes, fingerprints, mix
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Bytes of text that one block holds on average; its arrays take about fifty times that.
BLOCK_BYTES = 3 << 20
#: Text of one bucket of the table of texts, which one task reads, where the session's partitions would hold more.
BUCKET_BYTES = 256 << 20
#: Length of the grams whose hashes choose the anchors.
GRAM = 16
#: Blocks whose hashes one group compares: a hash takes four bytes, so a group has room for several blocks'.
HASHED_BLOCKS = 8
#: Anchors that at least this many blocks have are looked at string by string.
FREQUENT_BLOCKS = 100
#: Stretches that one group sorts on average.
GROUP_STRETCHES = 50_000
#: Stands for a null document id, which comes before all others.
NO_ID = -(1 << 63)

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@dataclass
class Stretches:
    """Runs of neighbouring strings with the same anchor: first string, number of strings, anchor, document."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray

    def take(self, rows: np.ndarray) -> Stretches:
        return Stretches(self.starts[rows], self.counts[rows], self.anchors[rows], self.owners[rows])


def find_stretches(batch: TextBatch, length: int) -> Stretches:
    """All strings of `length` bytes inside one text each, as stretches."""
    none = np.zeros(0, dtype=np.int64)
    total = int(batch.bounds[-1])
    if total <= length:
        return Stretches(none, none, none.astype(np.uint64), none)
    eight = eight_bytes(batch.data)
    least = mix(eight[:-8] + np.uint64(1)) ^ eight[8:]
    least = mix(least)
    width, span = 1, length - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    sizes = np.maximum(np.diff(batch.bounds) - length, 0)  # strings that start in each text
    first = np.repeat(batch.bounds[:-1] - (np.cumsum(sizes) - sizes), sizes)
    at = np.arange(len(first)) + first
    if not len(at):
        return Stretches(none, none, none.astype(np.uint64), none)
    values = least[at]
    heads = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (at[1:] != at[:-1] + 1)]))
    starts = at[heads]
    return Stretches(starts, np.diff(heads, append=len(at)), mix(values[heads]),
                     np.searchsorted(batch.bounds, starts, side="right") - 1)


class Questions:
    """Hashes of one block, each asked about once: do several documents have it, and do many blocks?"""

    def __init__(self, hashes: np.ndarray, names: np.ndarray, groups: int):
        self.values, self.place = np.unique(hashes, return_inverse=True)
        self.names = names
        self.groups = (self.values % np.uint64(groups)).astype(np.int64)
        self.order = np.argsort(self.groups, kind="stable")  # hashes by group

    def table(self, block: int) -> pa.Table:
        """By group 31 bits of each hash, and in the lowest bit whether several documents here have it."""
        low, high = np.full(len(self.values), np.iinfo(np.int64).max), np.full(len(self.values), NO_ID)
        np.minimum.at(low, self.place, self.names)
        np.maximum.at(high, self.place, self.names)
        codes = ((self.values >> np.uint64(33) << np.uint64(1)) | (low != high)).astype("<u4")
        asked = dict(_by_group(self.groups[self.order], codes[self.order]))
        return pa.table({"block": pa.array([block] * len(asked), pa.int64()), "group": pa.array(list(asked), pa.int64()),
                         "codes": pa.array([c.tobytes() for c in asked.values()], pa.binary())})

    def answers(self, table: pa.Table, column: str) -> np.ndarray:
        """The answer for every hash, in the order they were given."""
        found, bits = np.zeros(len(self.values), dtype=bool), _answers(table, column)
        for group, rows in _by_group(self.groups[self.order], self.order):
            found[rows] = bits[group][:len(rows)]
        return found[self.place]


def compare_hashes(rows: pa.Table, frequent_blocks: int) -> pa.Table:
    """Answer the questions of all blocks to one group."""
    codes = [np.frombuffer(c, "<u4") for c in rows.column("codes").to_pylist()]
    every = np.concatenate(codes)
    _, places, times = np.unique(every >> 1, return_inverse=True, return_counts=True)
    shared = times > 1
    shared[places[(every & 1) == 1]] = True
    cuts = np.cumsum([len(c) for c in codes])[:-1]
    bits = np.split(shared[places], cuts)
    frequent = np.split((times >= frequent_blocks)[places], cuts)
    return pa.table({"block": rows.column("block"), "group": rows.column("group"),
                     "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
                     "frequent": pa.array([np.packbits(b).tobytes() for b in frequent], pa.binary()),
                     "n_shared": pa.array([int(np.count_nonzero(b & ~f)) for b, f in zip(bits, frequent)], pa.int64()),
                     "n_frequent": pa.array([int(np.count_nonzero(f)) for f in frequent], pa.int64())})


class Block:
    """The documents of one block and what it asks of the groups, always in the same order."""

    def __init__(self, rows: pa.Table, length: int):
        order = np.lexsort((rows.column("print").to_numpy(), rows.column("doc_id").fill_null(NO_ID).to_numpy()))
        rows = rows.take(pa.array(order))
        self.names = rows.column("doc_id").fill_null(NO_ID).to_numpy()
        self.batch = TextBatch.of(rows.column("text").to_pylist())
        self.length = length
        self.parts = find_stretches(self.batch, length)

    def anchor_questions(self, groups: int) -> Questions:
        return Questions(self.parts.anchors, self.names[self.parts.owners], groups)

    def keep_shared(self, answers: pa.Table, groups: int) -> None:
        """Narrow the stretches to anchors that several documents have."""
        asked = self.anchor_questions(groups)
        keep = asked.answers(answers, "bits")
        self.frequent = asked.answers(answers, "frequent")[keep]
        self.parts = self.parts.take(keep)

    def string_questions(self, groups: int) -> Questions:
        """Asks about every string whose anchor is frequent."""
        p = self.parts.take(self.frequent)
        at = _ranges(p.starts, p.counts)
        prints = fingerprints(self.batch.data, at, np.full(len(at), self.length))
        return Questions(mix(prints), np.repeat(self.names[p.owners], p.counts), groups)

    def keep_shared_strings(self, answers: pa.Table, groups: int) -> None:
        """Cut the stretches of frequent anchors down to runs of strings that several documents have."""
        shared = self.string_questions(groups).answers(answers, "bits")
        rest, p = self.parts.take(~self.frequent), self.parts.take(self.frequent)
        at, of = _ranges(p.starts, p.counts)[shared], np.repeat(np.arange(len(p.starts)), p.counts)[shared]
        new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (of[1:] != of[:-1])])[:len(at)]
        heads = np.flatnonzero(new)
        self.parts = Stretches(np.concatenate([rest.starts, at[heads]]),
                               np.concatenate([rest.counts, np.diff(heads, append=len(at))]),
                               np.concatenate([rest.anchors, p.anchors[of[heads]]]),
                               np.concatenate([rest.owners, p.owners[of[heads]]]))

    def find_distinct(self, groups: int) -> None:
        """Find equal stretches, and the group of each."""
        p = self.parts
        to = (p.anchors % np.uint64(groups)).astype(np.int64)
        prints = fingerprints(self.batch.data, p.starts, p.counts + self.length - 1) ^ p.anchors
        order = np.lexsort((self.names[p.owners], prints, to))
        new = np.concatenate([[True], prints[order][1:] != prints[order][:-1]])[:len(order)]
        self.distinct = order[new]  # of equal stretches that of the smallest document
        self.distinct_of = np.empty(len(order), dtype=np.int64)
        self.distinct_of[order] = np.cumsum(new) - 1
        self.distinct_groups = to[self.distinct]

    def stretch_questions(self):
        """By group the distinct stretches: their bytes, numbers of strings, and smallest documents."""
        for group, rows in _by_group(self.distinct_groups, self.distinct):
            counts = self.parts.counts[rows]
            data = self.batch.data[_ranges(self.parts.starts[rows], counts + self.length - 1)]
            yield group, data, counts, self.names[self.parts.owners[rows]]

    def removed(self, answers: dict[int, np.ndarray]) -> np.ndarray:
        """Which bytes some string covers that an earlier document has; `answers` tell it for distinct stretches."""
        counts = self.parts.counts[self.distinct]
        earlier = np.zeros(int(counts.sum()), dtype=bool)
        at = np.cumsum(counts) - counts
        for group, rows in _by_group(self.distinct_groups, np.arange(len(self.distinct))):
            size = int(counts[rows].sum())
            earlier[at[rows[0]]:at[rows[0]] + size] = answers[group][:size]
        p = self.parts
        hit = earlier[_ranges(at[self.distinct_of], p.counts)]
        names = self.names[p.owners]
        hit |= np.repeat(names > names[self.distinct][self.distinct_of], p.counts)
        starts = _ranges(p.starts, p.counts)[hit]
        size = len(self.batch.data) + self.length
        cover = np.bincount(starts, minlength=size) - np.bincount(starts + self.length, minlength=size)
        return np.cumsum(cover)[:int(self.batch.bounds[-1])] > 0


def _by_group(groups: np.ndarray, values: np.ndarray):
    """Pairs of a group and its values; `groups` is sorted."""
    edges = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1, [len(groups)]]) if len(groups) else [0]
    for a, b in zip(edges, edges[1:]):
        yield int(groups[a]), values[a:b]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _answers(table: pa.Table, column: str = "bits") -> dict[int, np.ndarray]:
    return {g: np.unpackbits(np.frombuffer(b, np.uint8)).view(bool)
            for g, b in zip(table.column("group").to_pylist(), table.column(column).to_pylist())}


def earlier_strings(data: np.ndarray, counts: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """For every string of the stretches in `data` whether a smaller name than its own has it too.

    Of equal stretches only that of the smallest name is sorted; it answers for the others.
    """
    sizes = counts + length - 1
    starts = np.cumsum(sizes) - sizes
    prints = fingerprints(np.concatenate([data, np.zeros(8, np.uint8)]), starts, sizes)
    order = np.lexsort((names, prints))
    new = np.concatenate([[True], prints[order][1:] != prints[order][:-1]])[:len(order)]
    first = order[new]
    if len(first) < len(order):
        answers = earlier_strings(data[_ranges(starts[first], sizes[first])], counts[first], names[first], length)
        first_of = np.empty(len(order), dtype=np.int64)
        first_of[order] = np.cumsum(new) - 1
        offsets = np.cumsum(counts[first]) - counts[first]
        return answers[_ranges(offsets[first_of], counts)] | np.repeat(names > names[first][first_of], counts)
    at = _ranges(starts, counts)
    own = np.repeat(names, counts)
    order = two_stage_order(data, at, length)
    heads = np.flatnonzero(~shares_prefix(data, order, length))
    rows = np.searchsorted(at, order)
    least = np.minimum.reduceat(own[rows], heads) if len(heads) else own
    earlier = np.zeros(len(at), dtype=bool)
    earlier[rows] = np.repeat(least, np.diff(heads, append=len(order))) < own[rows]
    return earlier


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES,
                   frequent_blocks: int = FREQUENT_BLOCKS) -> DataFrame:
    """Remove from every (doc_id, text) the bytes that strings of an earlier document cover.

    A byte goes if it lies in a string of `length` bytes that also starts in a document with a
    smaller doc_id. Texts are judged as given, in UTF-8, and strings don't cross documents. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the rest, and
    `kept`, its bytes. Null texts are empty. A null doc_id comes before all others; rows with the
    same doc_id don't remove from each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    hash_groups = blocks // HASHED_BLOCKS + 1
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total // BUCKET_BYTES) + 1), most)
    name = f"quarry_texts_{uuid.uuid4().hex}"
    placed = rows.withColumn("print", F.xxhash64("text")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "print"), F.lit(blocks)))
    (placed.repartition(buckets, "block").write.bucketBy(buckets, "block")
     .option("path", new_folder(spark, "texts-by-block")).option("compression", "zstd").saveAsTable(name))
    texts = spark.table(name)

    def step(answers, number):
        return answers.filter(pa.array(answers.column("step").to_numpy() == number))

    def narrowed(rows, answers):
        block = Block(rows, length)
        block.keep_shared(step(answers, 1), hash_groups)
        if any_frequent:
            block.keep_shared_strings(step(answers, 2), hash_groups)
        block.find_distinct(groups)
        return block

    def ask_anchors(key, rows):
        return Block(rows, length).anchor_questions(hash_groups).table(key[0].as_py())

    def ask_strings(key, rows, answers):
        block = Block(rows, length)
        block.keep_shared(answers, hash_groups)
        return block.string_questions(hash_groups).table(key[0].as_py())

    def ask_stretches(key, rows, answers):
        found = [(key[0].as_py(), g, data.tobytes(), counts.astype("<u4").tobytes(), names.astype("<i8").tobytes())
                 for g, data, counts, names in narrowed(rows, answers).stretch_questions()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, _STRETCH_TYPES)],
                                    ["block", "group", "data", "counts", "names"])

    def answer_stretches(key, rows):
        data, counts, names = (
            [np.frombuffer(x, kind) for x in rows.column(c).to_pylist()]
            for c, kind in (("data", np.uint8), ("counts", "<u4"), ("names", "<i8")))
        every = np.concatenate(counts).astype(np.int64)
        earlier = earlier_strings(np.concatenate(data), every, np.concatenate(names), length)
        bits = np.split(earlier, np.cumsum([int(c.sum()) for c in counts])[:-1])
        return pa.table({"block": rows.column("block"), "group": rows.column("group"),
                         "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    def cut(key, rows, answers):
        block = narrowed(rows, answers)
        gone = block.removed(_answers(step(answers, 3)))
        out = []
        for doc, a, b in zip(block.names.tolist(), block.batch.bounds.tolist(), (block.batch.bounds[1:] - 1).tolist()):
            mask = gone[a:b]
            kept = block.batch.data[a:b][~mask].tobytes()
            spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[:1].sum())
            out.append((None if doc == NO_ID else doc, b - a, int(mask.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _RESULT_TYPES)],
                                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    def compared(questions, name, number):
        answers = questions.groupBy("group").applyInArrow(
            lambda rows: compare_hashes(rows, frequent_blocks), f"{answer}, frequent binary, n_shared long, n_frequent long")
        return written(answers, name).withColumn("step", F.lit(number))

    answer, question = "block long, group long, bits binary", "block long, group long, codes binary"
    by_block = texts.groupBy("block")
    hashes = compared(by_block.applyInArrow(ask_anchors, question), "shared-anchors", 1)
    stretches, any_frequent = hashes.agg(F.sum("n_shared"), F.sum("n_frequent")).first()
    if any_frequent:
        strings = compared(by_block.cogroup(hashes.groupBy("block")).applyInArrow(ask_strings, question), "shared-strings", 2)
        found = strings.agg(F.sum(F.col("n_shared") + F.col("n_frequent"))).first()[0] or 0
        stretches += found // 16  # neighbouring strings travel as one stretch
        hashes = hashes.union(strings)
    groups = (stretches or 0) // GROUP_STRETCHES + 1
    found = written(by_block.cogroup(hashes.groupBy("block")).applyInArrow(
        ask_stretches, "block long, group long, data binary, counts binary, names binary")
        .groupBy("group").applyInArrow(answer_stretches, answer), "earlier-strings").withColumn("step", F.lit(3))
    both = hashes.select(*found.columns, "frequent").unionByName(found.withColumn("frequent", F.lit(None).cast("binary")))
    return by_block.cogroup(both.groupBy("block")).applyInArrow(cut, RESULT + ", kept binary")


_STRETCH_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
_RESULT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def cut_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
