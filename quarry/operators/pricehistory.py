"""A stored history of listing prices, extended scrape by scrape.

Each scrape adds a folder with the listings whose price it changed, so the table grows with the
changes and earlier scrapes are never rewritten:
    scrape-<hex of the scrape id>/   (id, valid_from, price, before)
A folder counts once its write has finished. A merge that dies midway is simply redone, and merging a
scrape again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parse import parse_price

CHANGE_SCHEMA = "id string, valid_from string, price int, before int"


def scraped_prices(raw: DataFrame) -> DataFrame:
    """(scrape_id, id, price): the smallest usable price that a scrape has for a listing."""
    offers = raw.select("scrape_id", "id", parse_price(F.col("price")).alias("price")).where("price <> 0")
    return offers.groupBy("scrape_id", "id").agg(F.min("price").alias("price"))


class PriceHistory:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def merged(self) -> list[str]:
        """The scrapes merged so far, in binary order."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/scrape-*/_SUCCESS")
        system = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [found.getPath().getParent().getName() for found in system.globStatus(pattern) or []]
        return [bytes.fromhex(name.removeprefix("scrape-")).decode() for name in sorted(names)]

    def _folder(self, scrape: str) -> str:
        return f"{self.folder}/scrape-{scrape.encode().hex()}"

    def _changes(self) -> DataFrame:
        paths = [self._folder(scrape) for scrape in self.merged()]
        if not paths:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths)

    def merge(self, scrape: str, prices: DataFrame) -> None:
        """Add the prices (id, price) of one scrape, one row for each listing.

        Scrapes come in binary order of their ids; one that is older than the latest is refused.
        """
        merged = self.merged()
        if scrape in merged:
            return
        if merged and scrape < merged[-1]:
            raise ValueError(f"scrape {scrape} is older than {merged[-1]}, which is merged already")
        current = self._changes().groupBy("id").agg(F.max_by("price", "valid_from").alias("before"))
        changed = prices.join(current, "id", "left").where(~F.col("price").eqNullSafe(F.col("before")))
        (changed.select("id", F.lit(scrape).alias("valid_from"), "price", "before")
         .write.mode("overwrite").parquet(self._folder(scrape)))

    def periods(self) -> DataFrame:
        """One row for each listing and period of an unchanged price.

        `valid_to` is the scrape that ended the period, null for the latest; `change` is the
        difference to the listing's previous price, null for its first.
        """
        following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
        return self._changes().select("id", "valid_from", following.alias("valid_to"), "price",
                                      (F.col("price") - F.col("before")).alias("change"))
