"""Incremental rating table: mean score per (user, product) kept current batch by batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.incremental import MeanScoreTable, monthly_batches
from quarry.session import new_table_location
from quarry.sources.tables import read_table


def upsert_by_month(reviews: DataFrame, folder: str) -> DataFrame:
    """Merge the reviews month by month into the table at `folder` and return it."""
    table = MeanScoreTable(reviews.sparkSession, f"{folder}/table")
    for batch in monthly_batches(reviews, f"{folder}/batches-{uuid.uuid4().hex}"):
        table.merge(batch)
    return table.table()


def upsert_rating_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per (user, product) kept by merging the reviews month by month into a new table."""
    return upsert_by_month(read_table(spark, folder, "reviews"), new_table_location(spark, "rating_table"))
