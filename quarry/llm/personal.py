"""Find personal data: by patterns, and by a skip-chain conditional random field over what they find.

Patterns find well-formed email and IP addresses, card and phone numbers. The same number may stand
elsewhere in the text in a form that no pattern takes, say without its country code. So words with a
digit or an @ sign are also labelled by a random field. Neighbouring words share a potential, and so
do words of a document that repeat or resemble each other, however far apart, which keeps their
labels consistent. The patterns' findings teach the field its weights and stay fixed when messages
are passed; words that it then labels with near certainty become further findings.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import text_slices, written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Labels of the field are 0 for other words and 1 + the place in this list.
KINDS = ["email", "ip", "card", "phone"]
LABELS = 1 + len(KINDS)

# Every pattern begins where a run of its first characters does, or where the last match ended, and
# takes the run whole. So a long run without a match is read once, not once for each character.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(_LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_FROM_EDGE = re.compile(f"(?<!{_LOCAL})" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_BLANK = r"\x20\x09-\x0D"
WORD = re.compile(f"(?<![^{_BLANK}])[^{_BLANK}0-9@]*+[0-9@][^{_BLANK}]*+")
AROUND = ".,;:!?\"'()[]{}<>#$%&*|="


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while found := EMAIL.match(text, end) or EMAIL_FROM_EDGE.search(text, end):
        end = found.end()
        yield found.span()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all that the patterns find, by kind and start, in code points."""
    spans = [(0, *s) for s in _emails(text)] if "@" in text else []
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m.group().split("."))]
    for found in CARD.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *found.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return spans


# Features of a word, each with the number of its values: its shape (hashed), how many digits it
# has, and whether these pass the checks of card numbers and IP addresses.
SHAPES, DIGITS, CHECKS = 256, 21, 5


def word_features(word: str) -> tuple[int, int, int]:
    """The word's place in each of the feature's values."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", word[:64]))
    digits = re.sub("[^0-9]", "", word)
    parts = word.strip(AROUND).split(".") if word.count(".") < 8 else []
    check = 0
    if 13 <= len(digits) <= 19:
        check = 1 if passes_luhn(digits) else 2
    elif len(parts) == 4 and all(re.fullmatch("[0-9]{1,9}", p) for p in parts):
        check = 3 if all(int(p) <= 255 for p in parts) else 4
    return zlib.crc32(shape.encode("utf-8", "surrogatepass")) % SHAPES, min(len(digits), DIGITS - 1), check


def likeness(word: str) -> str:
    """What words that repeat or resemble each other have in common: their last seven digits, or all letters."""
    digits = re.sub("[^0-9]", "", word)
    return digits[-7:] if len(digits) >= 7 and "@" not in word else word.strip(AROUND).lower()


#: What is kept of a word: start and end without marks around it, three features, its label by the
#: patterns, whether the next word follows directly, and the next word like it (0 for none, else how
#: many words further on).
FIELDS = 8


def words_of(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The words with a digit or an @ sign, a row of FIELDS numbers for each."""
    ordered = sorted((start, end, kind) for kind, start, end in spans)
    starts = [s[0] for s in ordered]
    reach = np.maximum.accumulate([s[1] for s in ordered]).tolist() if ordered else []
    out: list[list[int]] = []
    alike: dict[str, int] = {}
    last_end = -1
    for found in WORD.finditer(text):
        word, (start, end) = found.group(), found.span()
        label, at = 0, bisect_right(starts, end - 1) - 1
        while at >= 0 and reach[at] > start:  # the kind listed first counts where spans overlap
            if ordered[at][1] > start:
                label = min(label or LABELS, 1 + ordered[at][2])
            at -= 1
        if out and not text[last_end:start].strip():
            out[-1][6] = 1
        key = likeness(word)
        if key in alike:
            out[alike[key]][7] = len(out) - alike[key]
        alike[key] = len(out)
        core = word.strip(AROUND) or word
        first = start + word.index(core)
        out.append([first, first + len(core), *word_features(word), label, 0, 0])
        last_end = end
    return np.array(out, dtype=np.int32).reshape(-1, FIELDS)


def read_documents(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the patterns' spans and the words that the field labels, as flat arrays."""
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans, words = [], []
            for text in batch.column("text").to_pylist():
                found = pattern_spans(text) if text else []
                spans.append([n for s in found for n in s])
                words.append(words_of(text, found).ravel() if text else [])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(pa.int32())),
                                              "words": pa.array(words, pa.list_(pa.int32()))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(read, "doc_id long, spans array<int>, words array<int>")


@dataclass
class WordGraph:
    """Words of many documents with their links: (from, to) pairs of neighbours and of similar words."""

    words: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> WordGraph:
        words = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, FIELDS)
        before, alike = np.flatnonzero(words[:, 6]), np.flatnonzero(words[:, 7])
        return cls(words, np.stack([before, before + 1]), np.stack([alike, alike + words[alike, 7]]))

    def examples(self) -> np.ndarray:
        """Each word's features, the labels of its four possible neighbours (LABELS for none), and its own."""
        labels = self.words[:, 5]
        around = np.full((4, len(labels)), LABELS)
        for i, (one, other) in enumerate((self.chain, self.skip)):
            around[2 * i][other], around[2 * i + 1][one] = labels[one], labels[other]
        return np.column_stack([self.words[:, 2:5], around.T, labels])


def _places(values: np.ndarray, size: int) -> np.ndarray:
    """One column for each value below `size`."""
    return (values[:, None] == np.arange(size)).astype(np.float64)


@dataclass
class SkipChainField:
    """Log potentials: of a word's features and label, of labels next to each other, and of similar words' labels."""

    node: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(cls, examples: np.ndarray, counts: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> SkipChainField:
        """Maximise the pseudo-likelihood: each word's label given its features and its neighbours' labels.

        Words with similar ones are learned a second time as if they stood alone, so that the bond
        between similar words holds without the help of the words beside them.
        """
        alone = examples[:, 5:7].min(axis=1) < LABELS
        examples, counts = np.concatenate([examples, examples[alone]]), np.concatenate([counts, counts[alone]])
        examples[len(alone):, 3:5] = LABELS
        features = np.hstack([_places(examples[:, i], n) for i, n in enumerate((SHAPES, DIGITS, CHECKS))] + [np.ones((len(examples), 1))])
        before, after, earlier, later = (_places(examples[:, i], LABELS) for i in range(3, 7))
        truth = _places(examples[:, 7], LABELS)
        weight = np.sqrt(counts)[:, None] / max(np.sqrt(counts).sum(), 1)  # so that rare examples count too
        field = cls(np.zeros((features.shape[1], LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS)))
        parts = [field.node, field.chain, field.skip]
        pace = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        for step in range(1, steps + 1):
            scores = features @ field.node + before @ field.chain + after @ field.chain.T + (earlier + later) @ field.skip
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            miss = weight * (chance / chance.sum(axis=1, keepdims=True) - truth)
            alike = (earlier + later).T @ miss
            slopes = [features.T @ miss, before.T @ miss + (after.T @ miss).T, (alike + alike.T) / 2]
            for value, slope, (mean, square) in zip(parts, slopes, pace):  # steps of adaptive size
                slope = slope + penalty * value
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return field

    def label_chances(self, graph: WordGraph, fixed: np.ndarray, rounds: int = 20) -> np.ndarray:
        """Chances of all labels for each word after passing messages; `fixed` words keep their label."""
        words = graph.words
        own = (self.node[words[:, 2]] + self.node[SHAPES + words[:, 3]] + self.node[SHAPES + DIGITS + words[:, 4]] + self.node[-1])
        own[fixed] = np.where(np.arange(LABELS) == words[fixed, 5][:, None], 0.0, -100.0)
        source = np.concatenate([graph.chain[0], graph.chain[1], graph.skip[0], graph.skip[1]])
        target = np.concatenate([graph.chain[1], graph.chain[0], graph.skip[1], graph.skip[0]])
        sizes = [graph.chain.shape[1]] * 2 + [graph.skip.shape[1]] * 2
        way_back = np.concatenate([np.arange(n) + shift for n, shift in zip(sizes, (sizes[0], 0, 2 * sizes[0] + sizes[2], 2 * sizes[0]))])
        bond = np.repeat(np.stack([self.chain, self.chain.T, self.skip, self.skip]), sizes, axis=0)
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds if len(source) else 0):
            belief = self._belief(own, target, messages)
            sent = belief[source] - messages[way_back]
            fresh = np.logaddexp.reduce(sent[:, :, None] + bond, axis=1)
            fresh -= np.logaddexp.reduce(fresh, axis=1)[:, None]
            settled = np.abs(fresh - messages).max() < 1e-3
            messages = (messages + fresh) / 2  # half steps keep loops from swinging
            if settled:
                break
        belief = self._belief(own, target, messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])

    @staticmethod
    def _belief(own: np.ndarray, target: np.ndarray, messages: np.ndarray) -> np.ndarray:
        return own + np.column_stack([np.bincount(target, messages[:, i], len(own)) for i in range(LABELS)])


def learn_field(read: DataFrame, max_examples: int = 20_000) -> SkipChainField | None:
    """Fit the field to the patterns' labels on all documents, as `read_documents` returned them.

    Equal examples are counted in Spark, so that the driver gets one row for each kind of word and
    surroundings: the `max_examples` most frequent ones. None if no document has any such word.
    """
    names = ["shape", "digits", "check", "before", "after", "earlier", "later", "label"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = Counter(map(tuple, WordGraph.of(batch.column("words")).examples().tolist()))
            table = np.array([[*k, n] for k, n in kinds.items()], dtype=np.int64).reshape(-1, len(names) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], [*names, "seen"])

    schema = ", ".join(f"{n} long" for n in [*names, "seen"])
    kinds = (read.select("words").mapInArrow(count, schema).groupBy(*names).agg(F.sum("seen").alias("seen"))
             .orderBy(F.desc("seen"), *names).limit(max_examples).collect())
    if not kinds:
        return None
    table = np.array(kinds, dtype=np.int64)
    return SkipChainField.fit(table[:, :-1], table[:, -1])


def further_spans(graph: WordGraph, chances: np.ndarray, fixed: np.ndarray, least: float) -> list[tuple[int, int, int, int]]:
    """(first word, kind, start, end) of what the field alone finds; words that follow directly make one span."""
    labels = chances.argmax(axis=1)
    sure = ~fixed & (labels > 0) & (chances.max(axis=1) >= least)
    out: list[tuple[int, int, int, int]] = []
    last = -2
    for i in np.flatnonzero(sure).tolist():
        kind, start, end = int(labels[i]) - 1, int(graph.words[i, 0]), int(graph.words[i, 1])
        if last == i - 1 and graph.words[last, 6] and out[-1][1] == kind:
            out[-1] = (*out[-1][:3], end)
        else:
            out.append((i, kind, start, end))
        last = i
    return out


def spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """Personal data in the texts of `docs` (doc_id, text), one row for each document.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the patterns' findings; base_sha256, the
    digest of their spans; and spans, which also has what the random field labels with a chance of
    at least `least`. Spans are spelled kind:start:end, in code points, by kind and start. Null and
    empty texts have none. Rows with repeated or null doc_ids are documents of their own. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    read = written(read_documents(docs), "personal-data")
    field = spark.sparkContext.broadcast(learn_field(read))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graph = WordGraph.of(batch.column("words"))
            more: list[tuple[int, int, int, int]] = []
            if len(graph.words):
                fixed = graph.words[:, 5] > 0
                more = further_spans(graph, field.value.label_chances(graph, fixed), fixed, least)
            bounds = np.cumsum([0, *(len(w) // FIELDS for w in batch.column("words"))])
            owners = np.searchsorted(bounds, [m[0] for m in more], side="right") - 1
            base = [list(zip(s[::3], s[1::3], s[2::3])) for s in batch.column("spans").to_pylist()]
            spans = [list(s) for s in base]
            for owner, (_, *span) in zip(owners.tolist(), more):
                spans[owner].append(tuple(span))
            counts = {f"n_{name}": [sum(s[0] == kind for s in found) for found in base] for kind, name in enumerate(KINDS)}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")} | {k: pa.array(v, pa.int64()) for k, v in counts.items()}
                | {"base_sha256": pa.array([hashlib.sha256(spell(s).encode()).hexdigest() for s in base], pa.string()),
                   "spans": pa.array([spell(sorted(s)) for s in spans], pa.string())})

    return read.mapInArrow(judge, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))
