"""The whole pipeline on planted documents: junk and copies go, every clean document comes out packed.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_clean_documents_come_through(spark, scratch):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("stone", "river", "field", "lamp", "cloud") for b in ("s", "ed", "ing", "er", "")]
    clean = {i: " ".join(rng.choices(words, k=rng.randint(60, 200))) for i in range(300)}
    junk = {1000 + i: " ".join(rng.choices(["win", "cash", "click", "$$$", "now!!"], k=80)) for i in range(200)}
    copies = {2000 + i: clean[i] for i in range(30)}
    near = {3000 + i: clean[i] + " more" for i in range(100, 130)}
    rows = [(i, t, "en", "a") for i, t in (clean | junk | copies | near).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 1000)) for i in [*clean, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    found = {p.doc_id for p in pieces}
    assert not found & junk.keys()
    for i in clean:  # exactly one of each group of copies
        assert len(found & {i, 2000 + i, 3000 + i}) == 1
    assert all(p.offset + p.length <= 1024 for p in pieces)
