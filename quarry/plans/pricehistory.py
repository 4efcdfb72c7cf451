"""Price history of listings: when each price changed, and by how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.pricehistory import PriceHistory, scraped_prices
from quarry.plans import sqltext
from quarry.session import new_table_location
from quarry.sources.tables import read_table


def track_prices(raw: DataFrame, folder: str) -> DataFrame:
    """Merge the scrapes of a snapshot table one after another into the history at `folder`."""
    spark = raw.sparkSession
    prices = scraped_prices(raw)
    staged = new_table_location(spark, "scraped_prices")
    prices.write.partitionBy("scrape_id").parquet(staged)
    stored = spark.read.schema(prices.schema).parquet(staged)
    history = PriceHistory(spark, folder)
    for scrape in sorted(row.scrape_id for row in stored.select("scrape_id").distinct().collect()):
        history.merge(scrape, stored.where(stored.scrape_id == scrape).select("id", "price"))
    return history.periods()


def track_listing_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price history of all listings, kept as a table that each scrape extends."""
    return track_prices(read_table(spark, folder, "listings"), new_table_location(spark, "price_history"))


TRACK_LISTING_PRICES_SQL = f"""
WITH prices AS (
  SELECT id, scrape_id, min(price) AS price
  FROM (SELECT id, scrape_id, {sqltext.parse_price('price')} AS price FROM listings)
  WHERE price <> 0 GROUP BY id, scrape_id),
steps AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY scrape_id) AS before FROM prices)
SELECT id, scrape_id AS valid_from, lead(scrape_id) OVER (PARTITION BY id ORDER BY scrape_id) AS valid_to,
       price, price - before AS change
FROM steps WHERE before IS NULL OR before <> price"""
