"""Exact deduplication by sorting content.

Rows are range-partitioned on their text with sampled splitters and sorted, which spills to
disk as needed. Equal texts then lie side by side, and each row is compared in full with its
neighbour. A text that fills more than its share of rows is spread over several ranges by
document id, and the few resulting runs are merged by their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.sources.tables import read_table


#: Characters of a text that decide on its range.
HEAD = 32


def _heavy_texts(rows: DataFrame, ranges: int) -> DataFrame:
    """Hashes of texts with over a quarter of a range's share of rows, and into how many parts to cut each.

    There are at most four for each range, and at most eight parts for each range in all.
    """
    share = max(rows.count() // (4 * ranges), 32)
    return (rows.groupBy("_hash").count().filter(F.col("count") > share)
            .select("_hash", F.ceil(F.col("count") / share).alias("_parts")))


def exact_duplicates(docs: DataFrame, normalise=lambda text: text, keep: str = "largest") -> DataFrame:
    """Group the rows of (doc_id, text) whose normalised texts are equal.

    Returns one row per input row: doc_id, keep_id (the id that stays), group_size, kept, and
    text_sha256 of the normalised text. `keep` is 'largest' or 'smallest' doc_id. A null text
    counts as empty. A null doc_id stays only if its whole group has null ids; of repeated rows
    with the id that stays, one is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text: Column = normalise(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn(
        "_hash", F.xxhash64("text"))
    heavy = F.broadcast(_heavy_texts(rows.select("_hash"), ranges))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "_parts"), F.lit(-1))
    best_first = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    best = F.max if keep == "largest" else F.min

    # splitters are sampled on the driver, so they hold the head of a text and its hash, not all of it
    place = [F.col("head"), F.col("_hash"), F.col("part")]
    placed = (rows.join(heavy, "_hash", "left")
              .select("doc_id", "text", "_hash", part.alias("part"), F.substring("text", 1, HEAD).alias("head"))
              .repartitionByRange(*place).sortWithinPartitions(*place, "text", best_first))
    run = Window.partitionBy(*place, "text")
    runs = written(placed.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), "part",
        F.row_number().over(run.orderBy(best_first)).alias("place"),
        best("doc_id").over(run).alias("run_id"), F.count(F.lit(1)).over(run).alias("run_size")), "text-runs")

    merged = (runs.filter("part >= 0 and place = 1").groupBy("text_sha256")
              .agg(best("run_id").alias("all_id"), F.sum("run_size").alias("all_size")))
    keep_id = F.when(F.col("part") >= 0, F.col("all_id")).otherwise(F.col("run_id"))
    return (runs.join(F.broadcast(merged), "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("all_size", "run_size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("run_id").eqNullSafe(keep_id)).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The rows of `docs` that stay when of equal texts one is kept, with all their columns.

    Of rows that repeat both doc_id and text one stays, whatever their other columns hold.
    """
    found = exact_duplicates(docs, keep=keep).filter("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    name = "_digest"
    while name in docs.columns:
        name += "_"
    rows = docs.withColumn(name, digest)
    same = (rows[name] == found["_kept_text"]) & rows["doc_id"].eqNullSafe(found["_kept_id"])
    return rows.join(found, same, "left_semi").dropDuplicates([name]).select(*[rows[c] for c in docs.columns])


def deduplicate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the largest doc_id stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


#: The same groups, stated with a grouping in SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
