"""Corpus operators on a small table with nulls, repeated rows, ties and columns of clashing names.

All texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import content_sort, encoding, idplanes, mixing, neardup, packing, quality, repeats, rules, tables, urls, warc

LONG = " ".join(f"word{i}" for i in range(400))
ROWS = [(1, "same text", "a"), (2, "same text", "a"), (2, "same text", "a"), (None, "same text", None), (3, None, "b"),
        (4, "", "b"), (5, LONG, "a"), (6, LONG + " more", "b"), (7, "x" * 5000, None), (None, None, "b"), (8, "a b c", "c")]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    clashing = ["size", "target", "part", "head", "key", "block", "print", "kept", "score", "n_words", "document"]
    return rows.select("*", *[F.lit(i).alias(c) for i, c in enumerate(clashing)])


def test_exact_duplicates(docs):
    found = content_sort.exact_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    same = [r for r in found if r.text_sha256 == hashlib.sha256(b"same text").hexdigest()]
    assert {(r.keep_id, r.group_size) for r in same} == {(2, 4)} and [r.doc_id for r in same if r.kept] == [2]
    least = content_sort.exact_duplicates(docs, keep="smallest").filter("kept and group_size = 4").collect()
    assert [r.doc_id for r in least] == [1]
    left = content_sort.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len({r[1] or "" for r in ROWS})


def test_exact_duplicates_keep_a_column_of_any_name(spark):
    rows = spark.createDataFrame([(1, "x", "mine"), (2, "y", "yours")], "doc_id long, text string, _digest string")
    assert {tuple(r) for r in content_sort.drop_exact_duplicates(rows).collect()} == {(1, "x", "mine"), (2, "y", "yours")}


def test_labels_of_other_documents_take_no_place_in_the_sample(spark):
    rows = spark.range(400).selectExpr("id * 1000 as doc_id", "if(id % 2 = 0, 'fine plain words', 'junk spam') as text")
    labels = spark.range(400_000).selectExpr("id as doc_id", "int(id div 1000 % 2 = 0) as quality")
    model = quality.train_quality_model(rows, labels, max_rows=100)
    good, bad = model.score(["fine plain words", "junk spam"])
    assert good > 0.8 and bad < 0.2


def test_heavy_text_is_spread_and_merged(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("t"), F.col("id").cast("string"))).alias("text"))
    found = content_sort.exact_duplicates(rows)
    assert {tuple(r) for r in found.filter("group_size > 1").select("keep_id", "group_size").distinct().collect()} == {(2997, 1000)}
    assert found.filter("kept").count() == 2001


def test_near_duplicates(docs):
    found = neardup.near_duplicates(docs).filter("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}


def test_near_copy_with_the_id_of_another_document(spark):
    other = " ".join(f"other{i}" for i in range(300))
    rows = [(1, LONG), (7, LONG + " more"), (7, other), (8, other + " more"), (9, "a b c")]
    left = neardup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {rows[0], rows[2], rows[4]}


def test_bands_of_many_unlinked_documents(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_SHINGLES", 600)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:40] + [f"v{k}x{i}" for i in range(20)]) for k in range(12)] + [" ".join(base)] * 2
    texts += [" ".join(base[:59] + ["end"])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(rows).collect()}
    assert found == {**{i: i for i in range(13)}, 13: 12, 14: 12}


def test_components_of_borderline_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_SHINGLES", 4000)
    rng = random.Random(7)
    texts = []
    for _ in range(90):  # each copy has its own few words changed, so pairs lie around the threshold
        words = [f"w{i}" for i in range(150)]
        for at in rng.sample(range(150), rng.randint(1, 5)):
            words[at] = f"v{rng.randint(0, 3)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    links = [(i, j) for j in range(len(texts)) for i in range(j)
             if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert 100 < len(links) < 3000
    for _ in texts:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(rows).collect()}
    assert found == dict(enumerate(component)) and len(set(component)) > 1


def test_repeated_passages(docs):
    found = repeats.remove_repeats(docs).filter("doc_id >= 5").orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans) for r in found] == [(0, 0), (len(LONG), 1), (0, 0), (0, 0)]
    assert bytes(found[1].kept) == b" more"


def test_token_shards_and_packing_agree(spark, docs):
    shards = idplanes.write_token_shards(docs, tables.new_folder(spark, "test-ids"))
    found = idplanes.read_token_shards(shards).orderBy("start").collect()
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    pieces = packing.pack_documents(docs, length=64).collect()
    assert sum(p.length for p in pieces) == sum(r.n_tokens for r in found)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and p.offset + p.length <= 64
        ends[p.sequence_id] = p.offset + p.length


def test_packed_pieces_hold_their_ids(docs):
    pieces = packing.pack_documents(docs, length=64).filter("doc_id = 5").orderBy("start").collect()
    ids, _ = encoding.WordCachedEncoder(encoding.default_vocabulary()).encode([LONG])
    assert [i for p in pieces for i in p.ids] == [*ids, 0] and all(len(p.ids) == p.length for p in pieces)


def mixed_words(table, shards=8):
    """Words, target and most repeats of each source, counted in the mix itself."""
    mix = mixing.mix_documents(table, shards)
    size = F.size(F.array_compact(F.split(F.coalesce("text", F.lit("")), " +"))) - F.coalesce("text", F.lit("")).endswith(" ").cast("int")
    planned = mixing.plan_mix(table, ["source"], shards).select("document.source", "target").distinct()
    words = mix.groupBy("source").agg(F.sum(size).alias("words"))
    return {r.source: (r.words or 0, r.target) for r in planned.join(words.withColumnRenamed("source", "s"),
                                                                  F.col("source").eqNullSafe(F.col("s")), "left").collect()}


def test_mix_reaches_targets(spark, docs, scratch):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(3000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/a")
    table = spark.read.parquet(f"{scratch}/a")
    assert all(abs(words - target) <= 1 for words, target in mixed_words(table).values())
    again = mixing.mix_documents(table.repartition(3), 8)
    assert mixing.mix_documents(table, 8).exceptAll(again).isEmpty() and again.count() > 3000
    assert mixing.mix_documents(docs, 4).columns == docs.columns


def test_mix_of_repeated_rows_and_null_ids(spark):
    rows = [(None, "w w w", "a")] * 3000 + [(1, "w w w", "b")] * 1000 + [(i, "w " * 5, "c") for i in range(1000)]
    found = mixed_words(spark.createDataFrame(rows, SCHEMA))
    assert all(abs(words - target) <= 3 for words, target in found.values())


def test_mix_passes_over_documents_that_are_too_long(spark):
    rows = [(i, "w " * (3 if i < 40 else 900), "a") for i in range(400)] + [(1000 + i, "w " * 400, "b") for i in range(450)]
    (a, target_a), (b, target_b) = (mixed_words(spark.createDataFrame(rows, SCHEMA))[s] for s in "ab")
    assert abs(a - target_a) < 0.001 * target_a and abs(b - target_b) <= 200


def test_exchange_finds_the_closest_sum():
    rng = random.Random(4)
    for _ in range(30):
        sizes = np.array([rng.randint(50, 900) for _ in range(10)])
        wanted = rng.uniform(0, sizes.sum())
        cut, more, less, missing = mixing.fill(np.arange(10), sizes, np.zeros(10, bool), wanted)
        chosen = (set(range(min(cut, 10))) | set(more)) - set(less)
        sums = [sum(sizes[i] for i in range(10) if m >> i & 1) for m in range(1024)]
        assert abs(wanted - sizes[list(chosen)].sum()) == pytest.approx(min(abs(wanted - s) for s in sums)) == pytest.approx(abs(missing))


def test_shares_are_capped():
    assert mixing.share_targets([10, 10, 80], [5, 2, 1]) == [30, 30, 40]
    assert mixing.share_targets([0, 5], [1, 1]) == [0, 5]


def test_quality_model_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality.score_corpus(spark, folder).filter("held_out")
    judged = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_rules_keep_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = rules.check_corpus(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r.quality: r.kept for r in judged.filter("not base_failed").groupBy("quality")
              .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.3


def test_few_labels_among_many_documents(spark):
    odd = "id % 200 = 1"
    figures = spark.range(20_000).selectExpr(
        "id as doc_id", "100L as n_words", "500L as word_chars", "0L as n_symbols", "0L as n_dup_lines",
        "0L as n_repeat_words", "0.5 + id % 7 / 100 as f_length", f"if({odd}, 0.9, id % 11 / 100) as f_symbols",
        f"if({odd}, 0.8, 0) as f_lines", "id % 5 / 100 as f_repeats", "id % 3 / 100 as f_capitals", "id % 13 / 100 as f_marks")
    figures = figures.select("doc_id", *[F.col(c).cast("double") if c in rules.FEATURES else c for c in figures.columns[1:]])
    labels = figures.filter("doc_id % 200 < 2").selectExpr("doc_id", "1 - doc_id % 200 as quality")
    kept = rules.find_unusual(figures, labels, max_rows=50).filter("kept").select("doc_id")
    assert kept.filter("doc_id % 200 = 1").isEmpty()
    assert kept.join(labels, "doc_id").count() == 100 and kept.count() > 18_000


def test_one_extreme_document_hides_no_others(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    extreme = " ".join(f"{i}" + "#!" * 5000 for i in range(60))  # made up for the test
    more = spark.createDataFrame([(-1, extreme)], "doc_id long, text string")
    found = rules.find_unusual(rules.rule_statistics(docs.select("doc_id", "text").union(more)), labels)
    bad = found.filter("not base_failed").join(labels.filter("quality = 0"), "doc_id")
    assert bad.filter("kept").count() < 0.3 * bad.count()


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.Example.org/es/1"), (2, "http://example.org/en/12?x"), (3, "https://a.com/de/"), (4, "nothing"),
         (5, None), (6, "http://b.org/"), (7, "http://notexample.org/es/")], "page_id long, url string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.filter_urls(pages).collect()}
    assert found == {1: ("www.example.org", "example.org/es/", "block"), 2: ("example.org", "example.org/en/1", "block"),
                     3: ("a.com", "com/de/", "block"), 4: ("", None, "allow"), 5: ("", None, "allow"),
                     6: ("b.org", "org/", "allow"), 7: ("notexample.org", "org/", "allow")}


def test_learned_url_rules(spark):
    rows = [(f"http://s{i % 9}.example.com/{'win' if i % 2 else 'news'}/{i}", bool(i % 2)) for i in range(200)]
    learned = urls.mine_block_rules(spark.createDataFrame(rows, "url string, blocked boolean")).rules
    assert [set(items) for items, _ in learned] == [{"path0:win"}]


def test_many_tokens_that_come_together_are_mined_as_one(spark):
    keys = "&".join(f"k{i}=1" for i in range(30))
    rows = [(f"http://s{i}.org/a{i}?{keys}", True) for i in range(100)] + [(f"http://s{i}.org/b{i}", False) for i in range(100)]
    learned = urls.mine_block_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert learned.rules == [(frozenset({"key:k0"}), 1.0)]
    pages = spark.createDataFrame([(1, "http://new.com/?k17=5"), (2, "http://new.com/?q=5")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.filter_urls(pages, [], learned).collect()} == {1: "block", 2: "allow"}


def test_rules_equal_a_plain_count(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        parts = [f"{k}{rng.randint(0, 2)}" for k in "abc"]
        rows.append(("http://x.org/?" + "&".join(parts), parts[:2] == ["a0", "b1"] or rng.random() < 0.1))
    learned = urls.mine_block_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    baskets = [({f"key:{k}" for k in url.split("?")[1].split("&")}, blocked) for url, blocked in rows]
    expected = {}
    names = sorted(set().union(*(b for b, _ in baskets)))
    for size in (1, 2, 3):
        for items in map(frozenset, itertools.combinations(names, size)):
            hits = [blocked for have, blocked in baskets if items <= have]
            sure = sum(hits) / max(len(hits), 1)
            if sum(hits) >= 20 and sure >= 0.8 and not any(part < items and c >= sure for part, c in expected.items()):
                expected[items] = sure
    assert expected and {i: pytest.approx(c) for i, c in learned.rules} == expected


def test_long_variants_of_sure_rules_displace_no_others(spark):
    rows = [("http://a.b.c.bad.net/d/e/f/g.htm?h=1", True)] * 40  # 12 tokens, in thousands of combinations
    rows += [(f"http://s{i}.org/win/{i}", i % 10 > 0) for i in range(100)] + [(f"http://s{i}.org/{i}", False) for i in range(100)]
    learned = urls.mine_block_rules(spark.createDataFrame(rows, "url string, blocked boolean")).rules
    assert (frozenset({"path0:win"}), 0.9) in learned and len(learned) < 20


def test_archives(spark):
    pages = spark.createDataFrame([(1, "u", "x"), (2, "u", "x"), (3, None, None), (4, "v", ""), (None, "w", "x"), (5, "y", "é")],
                                  "page_id long, url string, html string")
    index = warc.write_archives(pages, tables.new_folder(spark, "test-warc"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_records(index).collect()}
    assert found == {1: ("revisit", 2, 1), 2: ("response", None, 1), 3: ("revisit", 4, 0), 4: ("response", None, 0),
                     None: ("revisit", 2, 1), 5: ("response", None, 2)}
    assert warc.read_records(index.filter("page_id = 5")).first().payload == "é".encode()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert content_sort.exact_duplicates(docs).isEmpty()
    assert neardup.near_duplicates(docs).isEmpty()
    assert repeats.remove_repeats(docs).isEmpty()
    assert idplanes.read_token_shards(idplanes.write_token_shards(docs, tables.new_folder(spark, "test-ids"))).isEmpty()
    assert packing.pack_documents(docs).isEmpty()
    assert mixing.mix_documents(docs, 4).isEmpty()
    assert rules.find_unusual(rules.rule_statistics(docs), labels).isEmpty()
    assert quality.score_quality(docs, quality.train_quality_model(docs, labels)).isEmpty()
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(pages, tables.new_folder(spark, "test-warc"))).isEmpty()
