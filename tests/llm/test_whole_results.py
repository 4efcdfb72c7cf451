"""Corpus operators against plain Python over the same rows: every row is compared.

All texts are made up for the test. The rows hold nulls, empty texts, repeated rows and ids, ties,
characters of several bytes, a text of two million characters, and columns of clashing names.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import content_sort, encoding, idplanes, packing, repeats, rules, tables, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["stone", "river", "größe", "日本", "a", "lamp", "##", "10%", "Field", "no"]
    notice = "This notice stands in most of the documents, whatever they are about, and it is rather long."
    texts = []
    for i in range(160):
        own = " ".join(rng.choices(words, k=rng.randint(0, 90)))
        cut = rng.randint(0, len(own))
        texts.append(own[:cut] + notice + own[cut:] if i % 3 else own + "\n" + "same line\n" * (i % 4))
    texts += [texts[5], texts[5], texts[9] + "!", "", "", None, None, " \t\n", "x" * 3000, "ab" * 900]
    texts.append(" ".join(rng.choices(words, k=400_000)))
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, texts[5]), (None, None), (3, "another text of the same id " * 9)]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    return rows.select("*", *[F.lit(i).alias(c) for i, c in enumerate(["block", "print", "group", "kept", "n_bytes", "start"])])


def plain_removal(rows, length=50):
    """(doc_id, bytes, removed bytes, spans, hash of the rest) by a dictionary of all strings."""
    raw = [(float("-inf") if d is None else d, d, (t or "").encode()) for d, t in rows]
    least = {}
    for name, _, text in raw:
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            least[string] = min(name, least.get(string, name))
    out = []
    for name, doc, text in raw:
        kept, spans, end, last = bytearray(), 0, 0, False
        for i in range(len(text)):
            if i + length <= len(text) and least[text[i:i + length]] < name:
                end = i + length
            gone = i < end
            spans += gone and not last
            last = gone
            if not gone:
                kept.append(text[i])
        out.append((doc, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("frequent_blocks", [4, 1000])
def test_repeated_passages(docs, frequent_blocks):
    found = repeats.remove_repeats(docs, block_bytes=4000, frequent_blocks=frequent_blocks).drop("kept")
    expected = plain_removal(ROWS)
    assert Counter(map(tuple, found.collect())) == expected
    assert sum(row[2] > 0 for row in expected) > 100


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for doc, text in ROWS:
        groups[text or ""].append(doc)
    expected = Counter()
    for text, names in groups.items():
        keep = max((n for n in names if n is not None), default=None)
        for i, doc in enumerate(sorted(names, key=lambda n: (n != keep, n is None, n))):
            expected[doc, keep, len(names), i == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    found = content_sort.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(map(tuple, found.collect())) == expected


def plain_ids(end: int) -> list[tuple]:
    """(doc_id, ids with the end id) of every row, by the tokenizer alone."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(encoding.default_vocabulary())
    return [(doc, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]) for doc, text in ROWS]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_token_shards(spark, docs):
    shards = idplanes.write_token_shards(docs, tables.new_folder(spark, "test-ids"))
    found = sorted(idplanes.read_token_shards(shards).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (doc, len(ids), checksum(ids)) for doc, ids in plain_ids(2))
    names = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert names == sorted(names)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


def test_packed_sequences(docs):
    pieces = defaultdict(list)
    ends = {}
    for p in sorted(packing.pack_documents(docs, length=256).collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and p.offset + p.length <= 256 and p.ids_crc32 == checksum(p.ids)
        ends[p.sequence_id] = p.offset + p.length
        pieces[p.doc_id, p.doc_tokens].append((p.start, tuple(p.ids)))
    expected = defaultdict(list)
    for doc, ids in plain_ids(0):
        expected[doc, len(ids)].append(ids)
    assert pieces.keys() == expected.keys()
    for key, found in pieces.items():  # repeated rows have the same ids, so every piece can be looked up
        assert sum(len(ids) for _, ids in found) == sum(map(len, expected[key]))
        assert all(any(list(ids) == whole[start:start + len(ids)] for whole in expected[key]) for start, ids in found)


def test_rule_counts(docs):
    expected = Counter()
    for doc, text in ROWS:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        expected[doc, len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                 len(lines) - len(set(lines)), len(repeated)] += 1
    found = rules.rule_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == expected


def test_archives(spark, docs):
    index = warc.write_archives(docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.org/").alias("url"),
                                            F.col("text").alias("html")), tables.new_folder(spark, "test-warc"))
    found = warc.read_records(index).collect()
    groups = defaultdict(list)
    for doc, text in ROWS:
        groups[base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()].append((doc, len((text or "").encode())))
    assert Counter((r.payload_digest, r.page_id, r.payload_bytes) for r in found) == Counter(
        (digest, doc, size) for digest, rows in groups.items() for doc, size in rows)
    last = {digest: max((doc for doc, _ in rows if doc is not None), default=None) for digest, rows in groups.items()}
    for r in found:  # rows that repeat the largest id are responses too
        own = r.page_id == last[r.payload_digest]
        assert (r.record_type, r.refers_to) == (("response", None) if own else ("revisit", last[r.payload_digest]))
        assert not own or base64.b32encode(hashlib.sha1(r.payload).digest()).decode() == r.payload_digest
