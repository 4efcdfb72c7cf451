"""A price history extended scrape by scrape equals the one expected by hand, however often a scrape is merged."""

from __future__ import annotations

import pytest

from quarry.operators.pricehistory import PriceHistory, scraped_prices
from quarry.plans.pricehistory import track_prices

# (scrape_id, id, price); listing 2 is missing from one scrape, 3 never has a usable price
ROWS = [("s1", "1", "$50.00"), ("s1", "1", "$40.00"), ("s1", "2", "$70.00"), ("s1", "3", "$0.00"),
        ("s2", "1", "$40.00"), ("s2", "3", None), ("s3", "1", "$45.00"), ("s3", "2", "$70.00"),
        ("s4", "1", "$40.00"), ("s4", "2", "$60.00"), ("s4", "2", "$60.00")]
PERIODS = {("1", "s1", "s3", 40, None), ("1", "s3", "s4", 45, 5), ("1", "s4", None, 40, -5),
           ("2", "s1", "s4", 70, None), ("2", "s4", None, 60, -10)}


def test_history(spark, scratch):
    raw = spark.createDataFrame(ROWS, "scrape_id string, id string, price string")
    assert sorted(map(repr, track_prices(raw, scratch).collect())) == sorted(map(repr, track_prices(raw, scratch).collect()))
    assert {tuple(r) for r in track_prices(raw, scratch).collect()} == PERIODS
    history = PriceHistory(spark, scratch)
    assert history.merged() == ["s1", "s2", "s3", "s4"]
    with pytest.raises(ValueError, match="older"):
        history.merge("s0", scraped_prices(raw).select("id", "price"))


def test_no_listings(spark, scratch):
    raw = spark.createDataFrame([], "scrape_id string, id string, price string")
    assert track_prices(raw, scratch).isEmpty()
