"""Dense 1..N numbering in a global sort order without a single-partition window.

A bare `Window.orderBy(...)` moves every row into one task. Instead the rows are range
partitioned on the sort key and sorted within each partition; each row takes its
partition number and its position inside the partition; the positions are pinned with a
reliable checkpoint (so a retried task cannot renumber them); and a table of per-partition
row counts, one row per partition, gives each partition its starting offset. That table
is bounded by the number of partitions, so broadcasting it is always safe.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row index in the low 33 bits


def dense_index(df: DataFrame, order_by: list[str | Column], index_col: str,
                start: int = 1, dtype: str = "int", partitions: int | None = None) -> DataFrame:
    """Add `index_col` = start, start+1, ... following `order_by`, which must be unique."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    columns = df.columns
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .select("*",
                      F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_pos"))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    index = (F.col("_offset") + local + F.lit(start)).cast(dtype)
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*[F.col(c) for c in columns], index.alias(index_col)))


#: Rows that are ranked on the driver once counts have narrowed the search down to them.
LAST_ROWS = 10_000


def among_first(df: DataFrame, number: str, bits: int, ties: list[str], k: int) -> Column:
    """Whether a row is among the first `k` by `number` (a whole number of `bits` bits), then `ties`.

    The rows are not sorted. Counts over ever finer ranges of numbers find the range that holds the
    k-th row, and only that range's few rows are ranked. `ties` must tell rows apart.
    """
    start, shift, left = 0, bits, k
    inside = df.select(number, *ties)
    while shift > 0:
        step = min(12, shift)
        shift -= step
        bins = sorted(inside.groupBy(F.shiftright(number, shift).alias("bin")).count().collect())  # at most 4096 rows
        upto = list(accumulate(b["count"] for b in bins))
        at = next((i for i, total in enumerate(upto) if total > left), None)
        if at is None:  # there are no more than k rows
            return F.lit(True)
        left -= upto[at - 1] if at else 0
        start = bins[at]["bin"] << shift
        inside = inside.where(F.shiftright(number, shift) == bins[at]["bin"])
        if bins[at]["count"] <= LAST_ROWS:
            break
    if not left:
        return F.col(number) < start
    last = inside.orderBy(number, *ties).offset(left - 1).first()
    types = dict(df.dtypes)
    limit = F.struct(*[F.lit(last[c]).cast(types[c]).alias(c) for c in (number, *ties)])
    return F.struct(number, *ties) <= limit
