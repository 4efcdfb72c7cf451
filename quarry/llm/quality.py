"""A text quality classifier: logistic regression over hashed word n-grams.

Texts are turned into feature numbers without a vocabulary: every word, every pair of adjacent
words, and the shape of every word (its letter case, marks and length, as a back-off for rare
words) is hashed into a fixed table of weights. Weights are learned with follow-the-regularised-
leader updates, which keep most of them at zero, and a text's score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import text_slices
from quarry.llm.textbytes import TextBatch, fingerprints, mix
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Weight table size; feature numbers are the low bits of fingerprints.
BITS = 20

#: Shape of each byte: lower-case letters and bytes of other scripts, capitals, digits, other marks.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")


def features(texts: list[str | None], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in order, and where each text's features end."""
    batch = TextBatch.of(texts)
    words = batch.words()
    texts_of = words.text_of
    # a word's shape is that of its first two and its last four bytes, and whether it repeats the one before
    sizes = words.ends - words.starts
    shapes = _SHAPES[batch.data]
    tail = np.minimum(sizes, 4)
    repeats = np.zeros(len(sizes), dtype=np.uint64)
    repeats[1:] = (words.prints[1:] == words.prints[:-1]) & (texts_of[1:] == texts_of[:-1])
    shape = (fingerprints(shapes, words.starts, np.minimum(sizes, 2))
             ^ mix(fingerprints(shapes, words.ends - tail, tail) + repeats))
    pairs, first = words.ngrams(2)
    shape_pairs = mix(shape[first] + np.uint64(1)) ^ shape[first + 1] if len(first) else pairs
    kinds = [words.prints, mix(shape), pairs, mix(shape_pairs + np.uint64(2))]
    owners = [texts_of, texts_of, texts_of[first], texts_of[first]]
    order = np.argsort(np.concatenate(owners), kind="stable")
    mask = np.uint64((1 << bits) - 1)
    numbers = (np.concatenate(kinds)[order] & mask).astype(np.int32)
    return numbers, np.cumsum(np.bincount(np.concatenate(owners), minlength=len(batch)))


@dataclass
class QualityModel:
    """Weights by feature number, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good; an empty text gets that of the bias alone."""
        numbers, ends = features(texts, int(np.log2(len(self.weights))))
        sums = np.concatenate([[0.0], np.cumsum(self.weights[numbers], dtype=np.float64)])
        counts = np.diff(ends, prepend=0)
        margin = self.bias + (sums[ends] - sums[ends - counts]) / np.sqrt(np.maximum(counts, 1))
        return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_ftrl(rows: list[tuple[np.ndarray, int]], bits: int = BITS, alpha: float = 0.3, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.1, passes: int = 4, seed: int = 7) -> QualityModel:
    """Follow-the-regularised-leader with a learning rate for each weight.

    `rows` hold feature numbers and a label of 0 or 1. Both labels weigh the same in total, so
    that a rare one is learned too; the bias then restores their real shares.
    """
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    labels = np.array([y for _, y in rows])
    positive = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    importance = {1: 0.5 / positive, 0: 0.5 / (1 - positive)}
    counted = []
    for numbers, label in rows:
        at, times = np.unique(numbers, return_counts=True)
        counted.append((at, times / np.sqrt(max(len(numbers), 1)), label))

    def weights(at) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(counted)):
            at, x, label = counted[i]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * importance[label] * x
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return QualityModel(weights(slice(None)).astype(np.float32), float(np.log(positive / (1 - positive))))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, bits: int = BITS) -> QualityModel:
    """Fit on at most `max_rows` labelled documents, half of them of each label where there are enough.

    `labels` holds doc_id and quality (0 or 1); null labels and labels of unknown documents are
    passed over, and a doc_id with both labels counts twice. The sample is the first rows in an order
    given by a hash of doc_id, so it is the same on every run. Without any row the model gives 0.5.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64(F.col("text").cast("string")).alias("print"))
    usable = texts.select("doc_id", "print").join(known, "doc_id")  # labels of other documents must not fill the sample
    sample = None
    for label in (0, 1):
        part = (usable.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id", "print").limit(max_rows // 2))
        sample = part if sample is None else sample.union(part)
    rows = (texts.join(F.broadcast(sample.distinct()), ["doc_id", "print"])  # at most max_rows rows
            .dropDuplicates(["doc_id", "print", "quality"]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            numbers, ends = features(batch.column("text").to_pylist(), bits)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                "numbers": pa.array([x.tobytes() for x in np.split(numbers, ends[:-1])], pa.binary())})

    found = rows.mapInArrow(extract, "doc_id long, quality int, numbers binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], r["numbers"]))
    share = known.filter("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    model = fit_ftrl([(np.frombuffer(r["numbers"], dtype=np.int32), r["quality"]) for r in found], bits)
    if found:
        share = min(max(share, 1e-3), 1 - 1e-3)
        model.bias = float(np.log(share / (1 - share)))
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """`docs` with the probability, from 0 to 1, that each whole text is good, in `column`.

    Null and empty texts get the score of the bias. Columns keep their names, of which `column`
    must not be one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # a fixed number of weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 20):
            scores = shared.value.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, column])

    return docs.mapInArrow(score, _with_double(docs, column))


def _with_double(docs: DataFrame, column: str):
    from pyspark.sql import types as T

    return T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])


def held_out(doc_id="doc_id"):
    """A fixed fifth of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


#: Documents with a score of at least this are kept.
KEEP_SCORE = 0.3


def corpus_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The model learned from the labels outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, corpus_quality_model(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
