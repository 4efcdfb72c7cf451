"""Category dictionaries, one-hot slots and the assembled numeric feature vector.

A dictionary numbers the values of each category column from 0 by descending row count
(ties by value in binary order), the order a frequency-descending string indexer uses. A
column with n values gets n - 1 one-hot slots; the last value is encoded as all zeros.
Small dictionaries are collected once and applied as literal expressions, so encoding needs
no join and stays inside generated code. `sparse_features` is for columns with very many
values: it joins the dictionary as a table and gives sparse vectors for MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.profiling import category_domains
from quarry.operators.vocabulary import Vocabulary

MAX_CATEGORY_VALUES = 100_000


def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows, category_index, one_hot_slot) for each category column."""
    domains = category_domains(df, cols)
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    per_column = Window.partitionBy("column_name")
    ranked = domains.select(
        "column_name", "value", "rows",
        (F.row_number().over(order) - 1).cast("int").alias("category_index"),
        F.count(F.lit(1)).over(per_column).alias("_n"))
    slot = F.when(F.col("category_index") < F.col("_n") - 1, F.col("category_index")).cast("int")
    return ranked.select("column_name", "value", "rows", "category_index", slot.alias("one_hot_slot"))


@dataclass(frozen=True)
class CategoryDictionaries:
    """For each category column, its values in index order."""

    columns: tuple[tuple[str, tuple[str, ...]], ...]

    @staticmethod
    def from_frame(index: DataFrame, cols: list[str]) -> "CategoryDictionaries":
        rows = (index.select("column_name", "value", "category_index")
                .limit(MAX_CATEGORY_VALUES + 1).collect())
        if len(rows) > MAX_CATEGORY_VALUES:
            raise ValueError("category columns hold too many values for dense vectors; use sparse_features")
        by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
        for r in rows:
            by_col[r["column_name"]].append((r["category_index"], r["value"]))
        return CategoryDictionaries(tuple(
            (c, tuple(v for _, v in sorted(by_col[c]))) for c in cols))

    def width(self) -> int:
        return sum(max(len(values) - 1, 0) for _, values in self.columns)

    def one_hot(self) -> list[Column]:
        """n - 1 indicator expressions per column, in slot order."""
        out = []
        for col, values in self.columns:
            for value in values[:-1]:
                out.append(F.when(F.col(col) == F.lit(value), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out


def feature_vector(numeric_before: list[str], dictionaries: CategoryDictionaries,
                   vocabulary: Vocabulary, flags_col: str, numeric_after: list[str]) -> Column:
    """Unscaled features: numbers, one-hot slots, one flag per vocabulary token, numbers."""
    parts = [F.col(c).cast("double") for c in numeric_before]
    parts += dictionaries.one_hot()
    parts += [F.when(F.array_contains(F.col(flags_col), F.lit(name)), F.lit(1.0)).otherwise(F.lit(0.0))
              for name in vocabulary.names]
    parts += [F.col(c).cast("double") for c in numeric_after]
    return F.array(*parts)


def sparse_features(df: DataFrame, numeric_before: list[str], index: DataFrame, cols: list[str], vocabulary: Vocabulary,
                    flags_col: str, numeric_after: list[str], output: str = "features") -> DataFrame:
    """`df` with the features of `feature_vector` as one sparse MLlib vector.

    `index` is the table of `category_index`. Each column's values are looked up by a join, so a
    dictionary may have any size. Null and unknown values have all slots at zero. Of vocabulary
    tokens with the same name only one has a slot that is ever set.
    """
    from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, VectorAssembler

    last = {r["column_name"]: r["last"] for r in index.groupBy("column_name").agg(F.max("category_index").alias("last")).collect()}
    columns, rows = df.columns, df
    cols = [c for c in cols if last.get(c, 0) > 0]  # a single value needs no slot
    numbers, slots = [f"_index_{c}" for c in cols], [f"_slots_{c}" for c in cols]
    for col, number in zip(cols, numbers):
        known = index.where(F.col("column_name") == col).select(F.col("value").alias(f"_value_{col}"), F.col("category_index").alias(number))
        rows = (rows.join(known, F.col(col) == F.col(f"_value_{col}"), "left").drop(f"_value_{col}")
                .withColumn(number, F.coalesce(number, F.lit(last[col])).cast("double")))
    if cols:
        widest = df.sparkSession.createDataFrame([tuple(float(last[c]) for c in cols)], numbers)
        rows = OneHotEncoder(inputCols=numbers, outputCols=slots, dropLast=True).fit(widest).transform(rows)
    parts = [*numeric_before, *slots]
    if vocabulary.names:
        flags = CountVectorizerModel.from_vocabulary(vocabulary.names, flags_col, "_flags")
        rows, parts = flags.setBinary(True).transform(rows), [*parts, "_flags"]
    return VectorAssembler(inputCols=[*parts, *numeric_after], outputCol=output).transform(rows).select(*columns, output)
