"""Physical plans: pushed filters, no Python in native steps, no whole-table single task."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.operators import ratings as R
from quarry.plans import listings
from quarry.sources.tables import read_table


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_cleaning_is_one_native_stage_with_pruned_columns(spark, sf001):
    prepared = listings.clean_rows(spark, sf001)
    text = plan(prepared.clean)
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "* Filter" in text and "* Project" in text  # '*' marks whole-stage generated code
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert all(c not in read_schema for c in ("description", "listing_url", "host_name", "reviews_per_month"))
    assert "price:string" in read_schema


def test_dense_numbering_sends_only_partition_counts_to_one_task(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    users = R.user_dictionary(R.dedup_ratings(reviews))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        users.explain()
    lines = buffer.getvalue().splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single, "the offsets of the partitions are summed in one small task"
    for i in single:
        assert "HashAggregate(keys=[_part" in lines[i + 1]


def test_value_profile_limits_each_column_before_the_shuffle(spark, sf001):
    staged = listings.stage_listings(read_table(spark, sf001, "listings"))
    text = plan(profiling.column_value_profile(staged, listings.LISTING_COLUMNS, 20))
    assert "WindowGroupLimit" in text


def test_assignment_and_flags_stay_native(spark, sf001):
    from quarry.plans import segments

    assigned = segments.assign_fixed_centres(listings.clean_rows(spark, sf001).clean)
    text = plan(assigned.select("id", "prediction", F.col("distance")))
    assert "Python" not in text and "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_top_n_and_scoring_plan_no_pair_joins(spark, sf001):
    from quarry.plans import ratings

    encoded = ratings.encoded_ratings(spark, sf001)
    factors, _ = R.standin_factors(encoded)
    for df in (R.top_n_all_users(factors, 6), R.predict_pairs(encoded, factors, 3.0)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
