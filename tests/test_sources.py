"""Sources and sinks round trips through fresh folders, with awkward values built here."""

from __future__ import annotations

import os
from quarry.sources import csv as csvio


def test_csv_folder_keeps_quotes_newlines_and_spaces(spark, scratch):
    # Made-up listing text with the characters that break naive CSV handling.
    rows = [("1", 'He said "hi", then left', "line one\nline two\r\nline three"),
            ("2", " leading and trailing ", None), ("3", "", "comma, inside"), ("4", "Ünïcødé", "#not a comment")]
    schema = csvio.text_schema(["id", "name", "description"])
    df = spark.createDataFrame(rows, schema)
    folder = f"{scratch}/csv"
    csvio.write_csv_folder(df, folder, parts=3)
    with open(os.path.join(folder, "README.txt"), "w") as handle:
        handle.write("not data\n")
    back = csvio.read_csv_folder(spark, folder, schema, glob="*.csv")
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(rows)
    assert [g[:2] for g in got if g[0] != "3"] == [w[:2] for w in want if w[0] != "3"]
    assert dict((g[0], g[2]) for g in got) == dict((w[0], w[2]) for w in want)
    assert next(g for g in got if g[0] == "3")[1] in ("", None)


def test_multiline_and_typed_csv_readers(spark, scratch):
    path = os.path.join(scratch, "one.csv")
    with open(path, "w") as handle:
        handle.write('id,price,note\n1,$85.00,"two\nlines"\n2,,"said ""ok"""\n')
    text = csvio.read_csv_multiline(spark, path, ["id", "price", "note"])
    assert sorted(tuple(r) for r in text.collect()) == [("1", "$85.00", "two\nlines"), ("2", None, 'said "ok"')]
    typed = csvio.read_csv_typed(spark, path)
    assert dict(typed.dtypes)["id"] == "int"


def test_stored_vocabulary_cleans_new_data_the_same_way(spark, data_root):
    from quarry.plans import listings
    from quarry.session import table_location
    from quarry.sources.tables import read_table

    folder = f"{data_root}/sf0.1"
    cleaned = listings.prepare_listings_job(spark, folder)
    vocab = listings.load_vocabulary(spark, table_location(spark, "listings", "vocabulary"))
    again = listings.clean_listings(read_table(spark, folder, "listings"), vocab)
    assert vocab.tokens and sorted(map(tuple, again.collect())) == sorted(map(tuple, cleaned.collect()))


def test_json_lines_keep_nulls(spark, scratch):
    import json

    from quarry.sources.jsondocs import json_documents, write_json_lines

    df = spark.createDataFrame([(1, 2, None), (1, 1, 0.5)], "k int, a int, b double")
    docs = {r["k"]: json.loads(r["result"]) for r in json_documents(df, "k", ["a", "b"], ["a"]).collect()}
    assert docs == {1: {"result": [{"a": 1, "b": 0.5}, {"a": 2, "b": None}]}}
    write_json_lines(df, f"{scratch}/lines")
    lines = [json.loads(r[0]) for r in spark.read.text(f"{scratch}/lines").collect()]
    assert {"k": 1, "a": 2, "b": None} in lines
