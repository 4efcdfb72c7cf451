"""Personal data: patterns against plain searches, and what the random field adds.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from quarry.llm import personal

PLAIN = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN:
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield f"{kind}:{m.start()}:{m.end()}"


def test_patterns_equal_plain_search(spark):
    rng = random.Random(3)
    pieces = ["a.b@c.d", "@", "x@y", "%", ".", "1", "23", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "255", "256", "0.0", "é", "\n",
              " ", "+1 (555) 010-0199", "-", "(", "10.20.30.40", "001"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)] + ["", None]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans int, words string")
    found = {r.doc_id: r for r in personal.find_personal_data(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = list(plain_spans(text or ""))
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [found[i][f"n_{k}"] for k in personal.KINDS] == [sum(s.startswith(k) for s in spans) for k in personal.KINDS]
        assert set(spans) <= set(found[i].spans.split(",")) | {""}


def test_long_runs_take_linear_time():
    began = time.time()
    for unit in ("a", "1", "1.", "a@", "@", "+1(", "a.", " 1", "+", "1-", "x9"):
        text = unit * (1_000_000 // len(unit))
        personal.words_of(text, personal.pattern_spans(text))
    assert time.time() - began < 60


def directory(rng, number):
    """Text with a phone number, told twice, or a part number of the same form, told twice."""
    local = f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    told = f"+1 ({rng.randint(200, 999)}) {local}" if number % 2 else f"part {local}"
    return f"about {told} we say that again {told} is right"


def test_repeated_number_is_labelled_alike(spark):
    rng = random.Random(1)
    texts = [directory(rng, i) for i in range(600)]
    texts += ["call +1 (555) 010-0199 now, or dial just 010-0199 at home", "the part 010-0188 fits, and so does 010-0177 there"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal.find_personal_data(rows, least=0.8).collect()}
    start = texts[600].rindex("010-0199")
    assert found[600] == f"phone:5:22,phone:{start}:{start + 8}"
    assert found[601] == "" and all(found[i] == "" for i in range(0, 600, 2))


def test_messages_give_exact_chances_on_a_chain():
    rng = np.random.default_rng(2)
    field = personal.SkipChainField(rng.normal(size=(personal.SHAPES + personal.DIGITS + personal.CHECKS + 1, personal.LABELS)),
                                    rng.normal(size=(5, 5)), np.eye(5))
    words = np.zeros((3, personal.FIELDS), dtype=np.int64)
    words[:, 2], words[:, 5] = [1, 2, 3], [0, 0, 2]
    graph = personal.WordGraph(words, np.array([[0, 1], [1, 2]]), np.zeros((2, 0), dtype=int))
    own = field.node[[1, 2, 3]] + field.node[personal.SHAPES] + field.node[personal.SHAPES + personal.DIGITS] + field.node[-1]
    joint = np.exp(own[0][:, None] + own[1][None] + field.chain + field.chain[:, 2][None])  # the third word is known
    found = field.label_chances(graph, np.array([False, False, True]), rounds=60)
    assert np.allclose(found[0], joint.sum(axis=1) / joint.sum(), atol=1e-2)
    assert np.allclose(found[1], joint.sum(axis=0) / joint.sum(), atol=1e-2)


def test_held_out_findings(spark, data_root):
    """Without the patterns' help the field still finds most of what they find, and little else."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    read = personal.read_documents(docs)
    field = personal.learn_field(read.filter("doc_id % 2 = 0"))
    graph = personal.WordGraph.of(read.filter("doc_id % 2 = 1").toArrow().column("words").combine_chunks())
    truth = graph.words[:, 5]
    chances = field.label_chances(graph, np.zeros(len(truth), dtype=bool))
    found = np.where(chances.max(axis=1) >= 0.9, chances.argmax(axis=1), 0)
    assert (found == truth)[truth > 0].mean() > 0.95 and (truth == found)[found > 0].mean() > 0.95


def test_no_documents(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    bare = spark.createDataFrame([(1, "no such words"), (None, None)], "doc_id long, text string")
    assert [r.spans for r in personal.find_personal_data(bare).collect()] == ["", ""]
