"""A stored mean-score table kept current by merging batches of reviews.

Layout under the table folder:
    pairs/v=<n>/bucket=<b>/      (user_id, product_id, score_sum, reviews) of bucket b,
                                 rewritten by version n
    manifest/v=<n>/              one row per bucket: the version holding its current rows,
                                 and the last stream batch merged so far (if any)
    merged_ids/v=<n>/month=<m>/  review ids first merged by version n, by review month

Rows live in hash buckets of (user_id, product_id), so a merge rewrites only the buckets
its batch touches, not the whole table. A merge writes the touched buckets, then its
ledger entries, then the manifest; only a version with a manifest counts, so a merge that
dies midway leaves the table at the previous version and is simply redone.

Two ways to make a merge count each review once:
- the ledger: reviews whose id was merged before are dropped (only the ledger months the
  batch touches are read), so merging a batch twice writes nothing;
- a batch id: a stream that already deduplicates reviews in its own state passes its
  micro-batch id, and a batch no later than the last one merged is skipped.
Keys are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.timefns import utc_month
from quarry.operators.ratings import usable_score

PAIR_SCHEMA = "user_id string, product_id string, score_sum double, reviews bigint"
MANIFEST_SCHEMA = "bucket int, version int, batch_id bigint"


class MeanScoreTable:
    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        """`buckets` defaults to the session's shuffle partitions; it is fixed for the life
        of a table, so pass the same value whenever the folder is opened."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # -- reading ----------------------------------------------------------------------
    def _read(self, sub: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/{sub}")
        except AnalysisException:
            return None

    def version(self) -> int:
        """The latest committed version (0 for an empty table)."""
        manifest = self._read("manifest")
        if manifest is None:
            return 0
        return int(manifest.agg(F.max("v")).first()[0] or 0)

    def _manifest(self, version: int) -> dict[int, int]:
        if version == 0:
            return {}
        rows = self.spark.read.parquet(f"{self.folder}/manifest/v={version}").collect()
        return {r["bucket"]: r["version"] for r in rows if r["version"] is not None}

    def _bucket_rows(self, placement: dict[int, int]) -> DataFrame:
        paths = [f"{self.folder}/pairs/v={v}/bucket={b}" for b, v in sorted(placement.items())]
        if not paths:
            return self.spark.createDataFrame([], PAIR_SCHEMA)
        return self.spark.read.schema(PAIR_SCHEMA).parquet(*paths)

    def table(self) -> DataFrame:
        """(user_id, product_id, score, reviews) at the latest committed version."""
        pairs = self._bucket_rows(self._manifest(self.version()))
        return pairs.select("user_id", "product_id",
                            (F.col("score_sum") / F.col("reviews")).alias("score"),
                            F.col("reviews").cast("bigint").alias("reviews"))

    def _last_batch(self, version: int) -> int | None:
        """The latest stream batch that the version holds; batch ids of a stream only rise."""
        if version == 0:
            return None
        return self.spark.read.parquet(f"{self.folder}/manifest/v={version}").agg(F.max("batch_id")).first()[0]

    # -- writing ----------------------------------------------------------------------
    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("user_id", "product_id"), F.lit(self.buckets)).cast("int")

    def merge(self, reviews: DataFrame, batch_id: int | None = None, use_ledger: bool = True) -> int:
        """Merge a batch of reviews; returns the version now current."""
        current = self.version()
        last = self._last_batch(current)
        if batch_id is not None and last is not None and batch_id <= last:
            return current
        usable = (reviews.where(usable_score(F.col("score")))
                  .select("review_id", "user_id", "product_id", "score",
                          utc_month(F.col("review_time")).alias("month"))
                  .dropDuplicates(["review_id"]))
        ledger = self._read("merged_ids") if use_ledger else None
        if ledger is not None:
            months = [r["month"] for r in usable.select("month").distinct().collect()]
            touched_months = F.when(F.col("month").isNull(), None in months).otherwise(F.col("month").isin([m for m in months if m]))
            seen = ledger.where(touched_months & (F.col("v") <= current)).select("review_id")
            usable = usable.join(seen, "review_id", "left_anti")
        fresh = usable.checkpoint()
        if fresh.limit(1).count() == 0 and batch_id is None:
            return current
        added = (fresh.groupBy("user_id", "product_id")
                 .agg(F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n"))
                 .withColumn("bucket", self._bucket()))
        touched = sorted(r["bucket"] for r in added.select("bucket").distinct().collect())
        placement = self._manifest(current)
        nxt = current + 1
        if touched:
            before = (self._bucket_rows({b: placement[b] for b in touched if b in placement})
                      .withColumn("bucket", self._bucket()))
            merged = (before.join(added, ["bucket", "user_id", "product_id"], "full_outer")
                      .select("user_id", "product_id",
                              (F.coalesce("score_sum", F.lit(0.0)) + F.coalesce("_sum", F.lit(0.0))).alias("score_sum"),
                              (F.coalesce("reviews", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("reviews"),
                              "bucket"))
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/pairs/v={nxt}")
        if use_ledger:
            (fresh.select("review_id", "month").write.mode("overwrite").partitionBy("month")
             .parquet(f"{self.folder}/merged_ids/v={nxt}"))
        for b in touched:
            placement[b] = nxt
        rows = [(b, placement.get(b), last if batch_id is None else batch_id) for b in range(self.buckets)]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.folder}/manifest/v={nxt}"))
        return nxt


def monthly_batches(reviews: DataFrame, store: str) -> list[DataFrame]:
    """The reviews cut into batches by UTC calendar month of review_time, written to `store` once
    so that each batch reads its own rows only. Reviews without a time are a batch too."""
    columns = ["review_id", "user_id", "product_id", "score", "review_time"]
    month = utc_month(F.col("review_time")).alias("month")
    reviews.select(*columns, month).write.partitionBy("month").parquet(store)
    staged = reviews.sparkSession.read.schema(reviews.select(*columns, month).schema).parquet(store)
    months = sorted(staged.select("month").distinct().collect(), key=lambda r: r["month"] or "")
    return [staged.where(F.col("month").eqNullSafe(r["month"])).select(*columns) for r in months]
