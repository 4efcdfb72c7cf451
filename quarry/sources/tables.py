"""Parquet tables by name, and whole-table replacement of published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table `name` inside `folder` (`<folder>/<name>.parquet`)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters push down into the scan."""
    return spark.read.parquet(table_path(folder, name))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at `path` as a whole with `df`, then scan it back.

    The write is one job; readers of the returned frame see only the new files. A rerun
    with the same input gives the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet", user: str = "user_id",
                 item: str = "product_id", score: str = "score", **options) -> DataFrame:
    """(user_id, product_id, score) triples from any Spark table source.

    Only the three columns are selected, so columnar sources read nothing else.
    """
    df = spark.read.format(fmt).options(**options).load(path)
    return df.select(df[user].cast("string").alias("user_id"), df[item].cast("string").alias("product_id"),
                     df[score].cast("double").alias("score"))
