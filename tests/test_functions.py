"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.parse import parse_double, parse_key, parse_price, parse_whole
from quarry.functions.tokens import split_token_set, token_name


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_numbers_truncate_and_reject_words(spark):
    got = _one(spark, ["2", "2.0", "2.7", "Shared room", None, " 5 ", "-2.7", ".5", "5.", "1e3", "1,200", "",
                       "\t3", "99999999999"], lambda c: parse_whole(c, "int"))
    assert got == [2, 2, 2, None, None, 5, -2, 0, 5, None, None, None, None, None]


def test_decimal_text(spark):
    got = _one(spark, ["1.5", "50.0", "abc", None, "+0.25", "1.2.3"], parse_double)
    assert got == [1.5, 50.0, None, None, 0.25, None]


def test_price_after_last_dollar(spark):
    assert _one(spark, ["$528.00", "$1,200.00", "$0.00", None, "85"], parse_price) == [528, None, 0, None, 85]
    assert _one(spark, ["$1,200.00"], lambda c: parse_price(c, thousands=True)) == [1200]


def test_request_keys(spark):
    got = _one(spark, ["0", "abc", " 17", "-5", "", "12.5", "1" * 25, None, "42", "+7"], parse_key)
    assert got == [None, None, 17, -5, None, None, None, None, 42, 7]


def test_token_sets_keep_quotes_and_drop_empty(spark):
    got = _one(spark, ['{TV,Wifi}', '{"Cable TV",Wifi}', "{}", None, "{", '{a,,b}'], split_token_set)
    assert got == [["TV", "Wifi"], ['"Cable TV"', "Wifi"], [], None, [], ["a", "b"]]


def test_token_names(spark):
    got = _one(spark, ['"Cable TV"', "Family/kid friendly", " Self check-in ", "misc: en.item_49"], token_name)
    assert got == ["Cable_TV", "Family/kid_friendly", "Self_check-in", "misc:_en.item_49"]


def test_ratings_load_from_any_source_with_three_columns(spark, scratch):
    from quarry.sources.tables import read_ratings

    spark.createDataFrame([("u1", "p1", 4, "text")], "UserId string, ProductId string, Score int, note string") \
        .write.json(f"{scratch}/ratings")
    got = read_ratings(spark, f"{scratch}/ratings", "json", "UserId", "ProductId", "Score")
    assert got.columns == ["user_id", "product_id", "score"] and got.first()["score"] == 4.0
