"""Results stay whole and exact when one key holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import random
from quarry.plans.ratings import approx_distinct_raters


def test_rater_sketches_grow_with_the_raters(spark):
    rows = spark.range(3000).selectExpr("concat('P', id % 1000) product_id", "if(id < 1000, '', concat('U', id)) user_id")
    raters = approx_distinct_raters(rows)
    assert {r["raters"] for r in raters.collect()} == {3}
    # Aggregates with buffers of a fixed size would hold a full sketch for every product.
    assert "ObjectHashAggregate" in raters._jdf.queryExecution().executedPlan().toString()
