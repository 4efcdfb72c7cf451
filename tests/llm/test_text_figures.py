"""Vectorised text helpers against plain Python, on small texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import encoding, idplanes, neardup, packing, rules, suffixes, warc
from quarry.llm.encoding import WordCachedEncoder, default_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.none() | st.text(alphabet="aAbé \n\t#.　'1", max_size=60), max_size=6)
ENCODER = WordCachedEncoder(default_vocabulary())


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_encoding_equals_the_library(texts):
    ids, counts = ENCODER.encode(texts)
    expected = [ENCODER._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_tasks_of_a_run_share_known_words():
    encoder = encoding.shared_encoder(default_vocabulary(), "a")
    encoder.encode(["some words"])
    assert encoding.shared_encoder(default_vocabulary(), "a") is encoder
    assert encoding.shared_encoder(default_vocabulary(), "b") is not encoder


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_rule_counts(texts):
    found = rules.text_figures(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                    len(lines) - len(set(lines)), len(covered)]
        assert [int(found[c][i]) for c in rules.COUNTS] == expected


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_shingle_set_sizes(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, found in zip(texts, neardup.shingle_sets(texts)):
        words = WORD.findall((text or "").translate(lower))
        expected = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        assert len(found) == len(expected)


def test_sketch_agreement_follows_similarity():
    random = np.random.default_rng(3)
    pool = random.integers(0, 2**63, 1000, dtype=np.uint64)
    one, other, single = pool[:800], pool[200:], pool[:1]
    rows = neardup.sketch([one, other, single, single], bins=2000)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.05
    assert (rows[2] == rows[3]).all()


@settings(max_examples=150, deadline=None)
@given(st.binary(min_size=1, max_size=80).map(lambda b: bytes(97 + x % 3 for x in b)), st.integers(1, 12), st.data())
def test_two_stage_order(text, depth, data):
    allowed = list(range(max(len(text) - depth + 1, 0)))
    wanted = sorted(data.draw(st.sets(st.sampled_from(allowed)))) if allowed else []
    body = np.frombuffer(text, np.uint8)
    order = suffixes.two_stage_order(body, np.array(wanted, dtype=np.int64), depth)
    heads = [text[i:i + depth] for i in order]
    assert sorted(order.tolist()) == wanted and heads == sorted(heads)
    same = suffixes.shares_prefix(body, order, depth).tolist()
    assert same == [i > 0 and heads[i] == heads[i - 1] for i in range(len(heads))]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=50), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, bits):
    ids = np.array(ids, dtype=np.uint32)
    assert idplanes.from_planes(idplanes.to_planes(ids, bits), len(ids)).tolist() == ids.tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=9), st.data())
def test_cuts_are_the_cheapest(gaps, data):
    points = np.concatenate([[0], np.cumsum(gaps)])
    price = np.array([0, *(data.draw(st.sampled_from([1.0, 2.0, 5.0])) for _ in gaps)])
    cuts = packing.choose_cuts(points, price, 12)

    def cost(chosen):
        sizes = np.diff(points[chosen])
        return sum(packing.padding(int(s), 12) for s in sizes) + price[chosen].sum() if sizes.max() <= 12 else np.inf

    middle = range(1, len(points) - 1)
    every = [[0, *(i for k, i in enumerate(middle) if mask >> k & 1), len(points) - 1] for mask in range(1 << len(middle))]
    assert cost(cuts) == min(map(cost, every))


def test_warc_record_round_trip():
    payload = "<p>é\r\n\r\n</p>".encode()
    digest = warc.payload_digest(payload)
    url = "http://a.example/100%\r\nX: 1"
    found = warc.parse_record(warc.record_bytes(7, url, payload, digest, None))
    assert (found["page_id"], found["payload"], found["url"], found["record_type"]) == (7, payload, url, "response")
    found = warc.parse_record(warc.record_bytes(None, None, payload, digest, 7))
    assert (found["page_id"], found["refers_to"], found["payload_bytes"], found["url"]) == (None, 7, len(payload), None)


def test_near_ranges_are_read_together():
    ranges = [("a", 0, 10), ("a", 12, 5), ("a", 500, 10), ("b", 0, 4)]
    assert [r[:3] for r in warc.joined_ranges(iter(ranges), gap=10)] == [("a", 0, 17), ("a", 500, 10), ("b", 0, 4)]
