"""Text exchange formats for listings: CSV folders of the staged snapshot.

A snapshot written here keeps every value, quote and line break: fields holding commas,
quotes or newlines are quoted with inner quotes doubled, and the folder is read back with
every column as text from files ending in '.csv' only, so stray files beside the parts
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.listings import LISTING_COLUMNS, stage_listings
from quarry.sources.csv import read_csv_folder, text_schema, write_csv_folder


def export_listings_csv(raw: DataFrame, folder: str, parts: int | None = None) -> None:
    """Write the 34 listing columns as CSV parts with a header line each."""
    write_csv_folder(stage_listings(raw), folder, parts)


def import_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every '*.csv' part of `folder`, all columns as text, headers checked."""
    return read_csv_folder(spark, folder, text_schema(LISTING_COLUMNS), glob="*.csv")
