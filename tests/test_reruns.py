"""Jobs run twice, on tables stored as folders of parts, and on text that only looks like a number."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions.parse import parse_double
from quarry.plans import incremental, ratings


def test_trailing_line_break_is_no_number(spark):
    row = spark.range(1).select(parse_double(F.lit("17\n")).alias("bad"), parse_double(F.lit(" 17 ")).alias("good")).first()
    assert (row.bad, row.good) == (None, 17.0)


def test_earlier_results_stay_and_new_runs_start_empty(spark, sf001, scratch):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    folders = []
    for part in (0, 1):
        folders.append(os.path.join(scratch, str(part)))
        reviews.filter(F.crc32("user_id") % 40 == part).write.parquet(f"{folders[-1]}/reviews.parquet")
    first, second = (incremental.upsert_rating_table_job(spark, f) for f in folders)
    assert first.join(second, "user_id").isEmpty() and first.count() and second.count()
    kept = [ratings.ingest_reviews_job(spark, f) for f in folders]
    assert all(k.count() for k in kept)


def test_empty_reviews(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/reviews.parquet").limit(0).write.parquet(f"{scratch}/reviews.parquet")
    assert ratings.ingest_reviews_job(spark, scratch).isEmpty()


def test_reviews_without_a_time_count_once(spark, scratch):
    rows = [(1, "u", "p", 4.0, None), (2, "u", "p", 2.0, "2012-03-01"), (3, "v", "p", 5.0, None), (3, "v", "p", 5.0, None),
            (4, "v", "q", 1.0, "2012-04-01"), (5, "v", "q", None, None)]
    reviews = (spark.createDataFrame(rows, "review_id long, user_id string, product_id string, score double, review_time string")
               .withColumn("review_time", F.col("review_time").cast("timestamp")))
    for _ in range(2):  # merging everything again changes nothing
        merged = incremental.upsert_by_month(reviews, scratch)
        assert {tuple(r) for r in merged.collect()} == {("u", "p", 3.0, 2), ("v", "p", 5.0, 1), ("v", "q", 1.0, 1)}
