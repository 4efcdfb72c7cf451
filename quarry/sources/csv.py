"""CSV folders: write text tables as header-carrying parts and read them back losslessly.

Fields holding commas, double quotes or line breaks are quoted and inner quotes doubled,
so descriptions with newlines survive the round trip. Spark's CSV writer trims leading
and trailing spaces by default; both are turned off here so that text comes back as sent.
A multi-line CSV file cannot be split, so large inputs should be converted to Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOSSLESS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(columns: list[str]) -> T.StructType:
    """An all-string, all-nullable schema: no inference, values arrive exactly as sent."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def write_csv_folder(df: DataFrame, folder: str, parts: int | None = None) -> None:
    """Write `df` as CSV part files with a header line each, replacing the folder."""
    out = df.repartition(parts) if parts else df
    out.write.mode("overwrite").options(**_LOSSLESS).csv(folder)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    glob: str = "*.csv", check_header: bool = True) -> DataFrame:
    """Read every file of `folder` whose name matches `glob` as one table.

    With a declared schema there is no inference pass. `check_header` makes Spark compare
    each file's header with the schema's column names and fail on a mismatch.
    """
    reader = (spark.read.options(**_LOSSLESS)
              .option("pathGlobFilter", glob)
              .option("enforceSchema", "false" if check_header else "true")
              .option("mode", "FAILFAST")
              .schema(schema))
    return reader.csv(folder)


def read_csv_multiline(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV file with a header and multi-line quoted fields, every column as text."""
    return read_csv_folder(spark, path, text_schema(columns), glob="*")


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   glob: str = "*") -> DataFrame:
    """Read a CSV with a header; with no schema the types are inferred (an extra pass)."""
    reader = spark.read.options(**_LOSSLESS).option("pathGlobFilter", glob)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
