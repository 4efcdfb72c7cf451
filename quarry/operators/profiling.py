"""Data-quality profiling: null counts, summary statistics, domains, duplicates, probes.

Each profile is one aggregation over the table followed by an unpivot into a long
(check, column_name, value) shape, so adding columns widens one scan instead of adding
scans. Per-column value samples use `row_number() <= n`, which Spark plans with a partial
window group limit before the shuffle, so no task ever receives a whole column.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

_SEP = "\u0001"


def _long(row: DataFrame, value_type: str = "double") -> DataFrame:
    """Unpivot a one-row frame whose columns are named '<check><SEP><column>'."""
    cols = row.columns
    melted = row.select([F.col(f"`{c}`").cast(value_type).alias(c) for c in cols]).unpivot(
        [], cols, "_key", "value")
    return melted.select(
        F.split_part(F.col("_key"), F.lit(_SEP), F.lit(1)).alias("check"),
        F.split_part(F.col("_key"), F.lit(_SEP), F.lit(2)).alias("column_name"),
        F.col("value"),
    )


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, rows, null_rows) for every column, in one pass. Empty text is not null."""
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{_SEP}{c}") for c in cols]
    row = df.agg(*aggs)
    melted = row.unpivot(["rows"], [f"n{_SEP}{c}" for c in cols], "_key", "null_rows")
    return melted.select(
        F.split_part(F.col("_key"), F.lit(_SEP), F.lit(2)).alias("column_name"),
        F.col("rows"), F.col("null_rows"))


def sparse_columns(df: DataFrame, max_null_fraction: float, cols: list[str] | None = None) -> DataFrame:
    """Null profile with null_fraction and a `sparse` flag for columns above the threshold."""
    counts = null_counts(df, cols)
    fraction = F.try_divide(F.col("null_rows").cast("double"), F.col("rows").cast("double"))
    return counts.select("column_name", "rows", "null_rows", fraction.alias("null_fraction"),
                         (fraction > F.lit(float(max_null_fraction))).alias("sparse"))


def summary_statistics(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per column over non-null values, long form."""
    aggs = []
    for c in cols:
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"count{_SEP}{c}"), F.avg(x).alias(f"mean{_SEP}{c}"),
                 F.stddev_samp(x).alias(f"stddev{_SEP}{c}"), F.min(x).alias(f"min{_SEP}{c}"),
                 F.max(x).alias(f"max{_SEP}{c}")]
    return _long(df.agg(*aggs))


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column, text columns included: non-null count, mean, sample stddev and range.

    The range of a number is in min_number and max_number, that of text, in binary order, in
    min_text and max_text; what doesn't apply to a column is null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def figures(c: str):
        x = F.col(f"`{c}`")
        number = isinstance(types[c], T.NumericType)
        numbers = [f(x) if number else F.lit(None) for f in (F.avg, F.stddev_samp, F.min, F.max)]
        texts = [F.lit(None) if number else f(x) for f in (F.min, F.max)]
        return F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"),
                        *[v.cast("double").alias(n) for v, n in zip(numbers, ("mean", "stddev", "min_number", "max_number"))],
                        *[v.cast("string").alias(n) for v, n in zip(texts, ("min_text", "max_text"))])

    return df.agg(F.array(*[figures(c) for c in cols]).alias("figures")).select(F.inline("figures"))


def quality_figures(df: DataFrame, null_cols: list[str], numeric_cols: list[str],
                    category_cols: list[str], probes: list[tuple[str, object]]) -> DataFrame:
    """Nulls, summary statistics, distinct category counts and probe hits in one aggregation."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls{_SEP}{c}") for c in null_cols]
    for c in numeric_cols:
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"count{_SEP}{c}"), F.avg(x).alias(f"mean{_SEP}{c}"),
                 F.stddev_samp(x).alias(f"stddev{_SEP}{c}"),
                 F.min(x).cast("double").alias(f"min{_SEP}{c}"),
                 F.max(x).cast("double").alias(f"max{_SEP}{c}")]
    aggs += [F.count_distinct(F.col(f"`{c}`")).alias(f"distinct{_SEP}{c}") for c in category_cols]
    aggs += [F.count_if(F.col(f"`{c}`") == F.lit(v)).alias(f"suspect{_SEP}{probe_label(c, v)}")
             for c, v in probes]
    return _long(df.agg(*aggs))


def duplicate_row_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row: duplicates = rows - distinct rows, comparing `cols` with nulls equal."""
    cols = cols or df.columns
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicates"))


def duplicate_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, distinct key tuples and their difference (rows repeating a key)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ratings"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_pairs")).select(
        "ratings", "distinct_pairs", (F.col("ratings") - F.col("distinct_pairs")).alias("duplicates"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows) for every distinct value of every column, null included."""
    melted = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    return melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def column_value_profile(df: DataFrame, cols: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first n distinct values of each column, null first then binary order, with counts.

    Each task finds the first values of its own rows. Only these are merged, and only the n that
    remain for each column are counted, so other values, free text above all, are never shuffled.
    """
    cols = cols or df.columns
    ship_package(df.sparkSession)

    def first_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = [pa.array([], pa.string()) for _ in cols]
        for batch in batches:
            for i, values in enumerate(batch.columns):
                seen = pa.concat_arrays([first[i], values.cast(pa.string())]).unique()
                first[i] = seen.take(pc.array_sort_indices(seen, null_placement="at_start")[:n])
        for name, values in zip(cols, first):
            yield pa.RecordBatch.from_pydict({"column_name": pa.array([name] * len(values), pa.string()), "value": values})

    texts = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    order = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_first())
    first = (texts.mapInArrow(first_values, "column_name string, value string").distinct()
             .withColumn("position", F.row_number().over(order)).where(F.col("position") <= n))
    melted = texts.unpivot([], [F.col(f"`{c}`") for c in cols], "_column", "_value")
    return (melted.join(F.broadcast(first), (F.col("_column") == F.col("column_name"))
                        & F.col("_value").eqNullSafe(F.col("value")))
            .groupBy("column_name", "position", "value").agg(F.count(F.lit(1)).alias("rows")))


def category_domains(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows) over the non-null values of each category column."""
    return value_counts(df, cols).where(F.col("value").isNotNull())


def probe_label(column: str, value: object) -> str:
    """Probe name written 'column=value', with whole numbers written without a fraction."""
    if isinstance(value, float) and value.is_integer():
        value = int(value)
    return f"{column}={value}"


def probe_rows(df: DataFrame, probes: list[tuple[str, object]], keep: list[str]) -> DataFrame:
    """One row per (row, matching probe); the table is scanned once for all probes."""
    labels = [probe_label(c, v) for c, v in probes]
    hits = F.array_compact(F.array(*[F.when(F.col(c) == F.lit(v), F.lit(label))
                                     for (c, v), label in zip(probes, labels)]))
    any_hit = None
    for c, v in probes:
        cond = F.col(c) == F.lit(v)
        any_hit = cond if any_hit is None else (any_hit | cond)
    return df.where(any_hit).select(F.explode(hits).alias("probe"), *keep)


def schema_table(spark, fields: list[tuple[str, str, bool]]) -> DataFrame:
    """A schema as a table: (position, column_name, data_type, nullable)."""
    rows = [(i + 1, name, dtype, nullable) for i, (name, dtype, nullable) in enumerate(fields)]
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField("column_name", T.StringType(), False),
                           T.StructField("data_type", T.StringType(), False),
                           T.StructField("nullable", T.BooleanType(), False)])
    return spark.createDataFrame(rows, schema)


def schema_fields(df: DataFrame) -> list[tuple[str, str, bool]]:
    """(name, simple type name, nullable) for each column of a frame."""
    return [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
