"""Rule statistics of texts, and an isolation forest that finds unusual combinations of them.

Fixed rules reject what is bad on a single figure. Documents that pass them but combine figures
in a way few others do are found by random splits: the fewer splits it takes to set a document
apart, the more unusual it is. How unusual a document may be is calibrated on labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import text_slices, written
from quarry.llm.textbytes import SPACES, TextBatch, fingerprints
from quarry.session import ship_package
from quarry.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))

#: Characters of a usual word; a text of such words has the middle figure for length.
USUAL_LENGTH = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Base rules: too short, or more than half of the words in repeated three-word windows.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def _repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of the same owner, and which equal an earlier one."""
    order = np.lexsort((keys, owners))
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def text_figures(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Counts of each whole text, and the share figures that the forest looks at."""
    batch = TextBatch.of(texts)
    words, body, size = batch.words(), batch.body, len(batch)
    owners, n_words = words.text_of, words.counts
    visible = ~SPACES[body]

    lines = np.concatenate([[0], np.flatnonzero(body == 0x0A) + 1])  # every text ends with a line feed
    starts, ends = lines[:-1], lines[1:] - 1
    with_word = np.flatnonzero(np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts))
    starts, ends = starts[with_word], ends[with_word]
    line_owners = np.searchsorted(batch.bounds, starts, side="right") - 1
    _, copied = _repeated(fingerprints(batch.data, starts, ends - starts), line_owners)

    prints, first = words.ngrams(3)
    twice, _ = _repeated(prints, owners[first])
    covered = np.zeros(len(owners) + 1, dtype=np.int64)
    np.add.at(covered, first[twice], 1)
    np.add.at(covered, first[twice] + 3, -1)
    in_repeat = np.cumsum(covered[:-1]) > 0

    figures = {
        "n_words": n_words, "word_chars": batch.per_text(visible & ((body & 0xC0) != 0x80)),
        "n_symbols": batch.per_text(SYMBOLS[body]),
        "n_dup_lines": np.bincount(line_owners[copied], minlength=size),
        "n_repeat_words": np.bincount(owners[in_repeat], minlength=size)}
    per_word = np.maximum(n_words, 1)
    chars = np.maximum(figures["word_chars"], 1)
    marks = batch.per_text(MARKS[body])
    # all from 0 to 1, so that one extreme text can't stretch the range that splits are drawn from
    figures |= {"f_length": figures["word_chars"] / (figures["word_chars"] + USUAL_LENGTH * per_word),
                "f_symbols": figures["n_symbols"] / (figures["n_symbols"] + per_word),
                "f_lines": figures["n_dup_lines"] / np.maximum(np.bincount(line_owners, minlength=size), 1),
                "f_repeats": figures["n_repeat_words"] / per_word,
                "f_capitals": batch.per_text(CAPITALS[body]) / chars, "f_marks": marks / (marks + per_word)}
    return figures


FEATURES = ["f_length", "f_symbols", "f_lines", "f_repeats", "f_capitals", "f_marks"]
FIGURES = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FEATURES)])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Counts and shares of every document (doc_id, text); null and empty texts have zeros."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")} | text_figures(batch.column("text").to_pylist()))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(measure, FIGURES))


def average_path(size: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree of `size` leaves."""
    size = np.asarray(size, dtype=np.float64)
    many = np.maximum(size, 2)
    return np.where(size > 2, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many, np.where(size == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays: the split feature (-1 at leaves), its value, both children, the path length at leaves."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    sample: int

    @classmethod
    def fit(cls, rows: np.ndarray, space: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Isolate `rows` with splits anywhere in the range of `space`, even where `rows` are all alike."""
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        most = max(int(np.ceil(np.log2(max(sample, 2)))), 1)
        made = []
        for _ in range(trees):
            nodes: list[list[float]] = []
            waiting = [(rows[random.choice(len(rows), sample, replace=False)], 0, -1, 0, space.min(axis=0), space.max(axis=0))]
            while waiting:
                part, depth, parent, side, low, high = waiting.pop()
                if parent >= 0:
                    nodes[parent][2 + side] = len(nodes)
                open_features = np.flatnonzero(high > low)
                if depth >= most or len(part) < 2 or not len(open_features):
                    nodes.append([-1, 0.0, 0, 0, depth + float(average_path(len(part)))])
                    continue
                feature = int(random.choice(open_features))
                value = random.uniform(low[feature], high[feature])
                here = len(nodes)
                nodes.append([feature, value, 0, 0, 0.0])
                left = part[:, feature] <= value
                below, above = high.copy(), low.copy()
                below[feature] = above[feature] = value
                waiting += [(part[left], depth + 1, here, 0, low, below), (part[~left], depth + 1, here, 1, above, high)]
            table = np.array(nodes)
            made.append((table[:, 0].astype(int), table[:, 1], table[:, 2:4].astype(int), table[:, 4]))
        return cls(made, sample)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the fewer splits set a row apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, children, length in self.trees:
            at = np.zeros(len(rows), dtype=int)
            while True:
                split = feature[at]
                inner = split >= 0
                if not inner.any():
                    break
                right = rows[every, np.maximum(split, 0)] > value[at]
                at = np.where(inner, children[at, right.astype(int)], at)
            total += length[at]
        scale = max(float(average_path(self.sample)), 1e-9)
        return 2 ** (-total / max(len(self.trees), 1) / scale)


#: Steps of the anomaly score that thresholds are chosen from.
SCORE_BINS = 1000


def choose_limit(counts: dict[tuple[int, int], int], loss_price: float) -> float | None:
    """The score above which to reject: most bad rows caught, less `loss_price` times the good ones lost.

    `counts` holds the rows by bin of the score and label; both labels' shares count, not their
    numbers. None if one of the labels is missing or no limit is worth its losses.
    """
    bad, good = (np.zeros(SCORE_BINS + 1) for _ in range(2))
    for (place, quality), count in counts.items():
        (good if quality else bad)[place] += count
    if not bad.sum() or not good.sum():
        return None
    above = [np.concatenate([np.cumsum(x[::-1])[::-1][1:], [0]]) / x.sum() for x in (bad, good)]
    gain = above[0] - loss_price * above[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(best[len(best) // 2]) / SCORE_BINS if gain.max() > 0 else None


def find_unusual(figures: DataFrame, labels: DataFrame, loss_price: float = 20.0, max_rows: int = 20_000) -> DataFrame:
    """`figures` with base_failed, the forest's anomaly score, and whether the document is kept.

    The forest is built from good documents that pass the base rules, with splits over the range of
    all that pass, labelled or not, and scores every document. Its trees draw their samples from the
    first `max_rows` of these good documents by a hash of doc_id, so how few of all documents have
    labels doesn't matter. `labels` holds doc_id and quality (1 is good, 0 bad). All labels calibrate
    the threshold, where losing a good document counts as `loss_price` bad ones let through.
    Without labels of both kinds nothing is rejected beyond the base rules.
    """
    spark = figures.sparkSession
    ship_package(spark)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").filter("quality in (0, 1)")
    good = known.filter("quality = 1").select("doc_id").distinct()
    passed = figures.filter(f"not ({BASE_FAILED})")
    rows = (passed.join(good, "doc_id").orderBy(F.xxhash64("doc_id"), *FEATURES).limit(max_rows)
            .select(*FEATURES).collect())
    ends = passed.agg(*[F.min(c) for c in FEATURES], *[F.max(c) for c in FEATURES]).first()
    space = np.array(ends).reshape(2, -1)
    forest = spark.sparkContext.broadcast(IsolationForest.fit(np.array(rows), space) if rows else None)

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        table = np.column_stack([c.to_numpy() for c in columns])
        return pd.Series(forest.value.score(table) if forest.value else np.zeros(len(table)))

    scored = written(figures.select("*", F.expr(BASE_FAILED).alias("base_failed"), anomaly(*FEATURES).alias("anomaly")),
                     "rule-scores")
    bins = (scored.filter("not base_failed").join(known, "doc_id")
            .groupBy(F.ceil(F.col("anomaly") * SCORE_BINS).alias("bin"), "quality").count().collect())
    limit = choose_limit({(r["bin"], r["quality"]): r["count"] for r in bins}, loss_price)
    fine = F.lit(True) if limit is None else F.col("anomaly") <= F.lit(limit)
    return scored.withColumn("kept", ~F.col("base_failed") & fine)


def check_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    figures = written(rule_statistics(read_table(spark, folder, "documents")), "rule-statistics")
    return find_unusual(figures, read_table(spark, folder, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "anomaly")
