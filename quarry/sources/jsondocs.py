"""JSON output: one document per key, or whole tables as JSON lines, nulls kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_documents(df: DataFrame, key: str, fields: list[str], order_by: list[str]) -> DataFrame:
    """(key, result) with result = {"result": [records of the key, sorted by order_by]}.

    Records are built as structs whose leading fields are `order_by`, so sorting the
    collected list orders them; null fields are written as JSON null.
    """
    rest = [f for f in fields if f not in order_by]
    record = F.struct(*order_by, *rest)
    doc = F.struct(F.sort_array(F.collect_list(record)).alias("result"))
    return df.groupBy(key).agg(F.to_json(doc, {"ignoreNullFields": "false"}).alias("result"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing the folder; null fields are written."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
