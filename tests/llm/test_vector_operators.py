"""Hard negatives and vector codes against plain versions, with nulls, ties and repeated rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quarry.llm import negatives, vectorcodes, vectors

SCHEMA = "vec_id long, vector array<float>, label int, score int, block string, row int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = [(i, [float(np.float32(rng.choice([-1, 1]) * rng.randint(0, 6) / 8)) for _ in range(16)], rng.choice([0, 0, 0, 1, 2]))
           for i in range(700)]
    out += [(900 + i, list(out[3][1]), i % 2) for i in range(40)]  # ties with every anchor
    nan, inf = math.nan, math.inf
    out += [(1000, None, 1), (1100, [nan] * 16, 1), (1200, [inf] * 16, 1), (1300, [None] * 16, 1), (1400, [0.0] * 16, None),
            (None, [0.5] * 16, 1)]
    rng.shuffle(out)
    return out


def plain_negatives(rows):
    known = [(i, np.floor(256 * np.array(v, float)).astype(int), y) for i, v, y in rows
             if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, ya in known:
        if a % 100:
            continue
        ranked = sorted((-int(va @ v), i, y) for i, v, y in known if i != a)
        for ps, p, _ in [r for r in ranked if r[2] == ya][:5]:
            fit = [(n, -ns) for ns, n, y in ranked if y != ya and 80 * -ps <= 100 * -ns <= 100 * -ps][:5]
            out |= {(a, p, k + 1, n, -ps, ns) for k, (n, ns) in enumerate(fit)}
    return out


def test_negatives_equal_plain_search(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    found = negatives.mine_negatives(table(spark, rows), "vec_id % 100 = 0").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows) and len(found) > 50


def test_blocks_are_cut_by_components(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_CELLS", 160)
    usable = table(spark, rows).filter("vec_id < 700").coalesce(1)
    sizes = [vectors.table_of(bytes(r.block)).num_rows for r in vectors.in_blocks(usable).collect()]
    assert sizes == [10] * 70


def plain_codes(rows, parts=8, entries=16, rounds=6):
    known = sorted(((i is None, i or 0, v), y) for i, v, y in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([np.floor(4096 * np.array(k[2], float)) for k, _ in known]).astype(int).reshape(len(known), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = np.square(whole[:, :, None] - books[None]).sum(axis=3)
        codes = apart.argmin(axis=2)
        for p in range(parts if turn < rounds else 0):
            for e in range(len(books[p])):
                own = whole[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    errors = apart.min(axis=2).sum(axis=1)
    return sorted((k[1] if not k[0] else -1, y if y is not None else -1, bytes(c.tolist()), int(e))
                  for (k, y), c, e in zip(known, codes, errors)), books


def test_codes_equal_plain_rounds(spark, rows):
    given = [(i, v, y) for i, v, y in rows] + [(7, [0.25] * 16, 0)]  # a repeated id
    found, books = vectorcodes.fit_codes(table(spark, given))
    expected, plain_books = plain_codes(given)
    assert (books == plain_books).all()
    ids = [(-1 if r.vec_id is None else r.vec_id, -1 if r.label is None else r.label, bytes(r.code), r.error) for r in found.collect()]
    assert sorted(ids) == expected


def test_codes_stand_for_near_vectors(spark, rows):
    given = table(spark, rows).filter("vec_id < 700")
    found, books = vectorcodes.fit_codes(given)
    for row in found.join(given, "vec_id").select("vec_id", "code", "error", "vector").limit(50).collect():
        apart = np.square(vectorcodes.decode(bytes(row.code), books) - np.array(row.vector)).sum()
        assert abs(apart - row.error / 4096 ** 2) < 0.01


def test_few_and_no_vectors(spark, rows):
    found, books = vectorcodes.fit_codes(table(spark, [(1, [1.0] * 16, None), (2, [2.0] * 16, None), (3, None, 1)]))
    assert books.shape == (8, 2, 2) and {(r.vec_id, bytes(r.code)) for r in found.collect()} == {(1, bytes(8)), (2, b"\1" * 8)}
    assert vectorcodes.fit_codes(table(spark, []))[0].isEmpty()
    assert negatives.mine_negatives(table(spark, []), "vec_id % 100 = 0").isEmpty()


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="same number of components"):
        vectorcodes.fit_codes(table(spark, [(1, [1.0] * 16, 1), (2, [1.0] * 8, 1)]))
