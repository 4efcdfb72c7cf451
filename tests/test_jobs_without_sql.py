"""Jobs with no reference SQL, checked against brute force, bounds or their batch twin."""

from __future__ import annotations

import duckdb
import pytest

from quarry.plans import listings, ratings


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approximate_raters_stay_within_the_allowed_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r["product_id"]: r["raters"] for r in ratings.approx_distinct_raters_job(spark, folder).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT product_id, count(DISTINCT user_id) FROM (
          SELECT DISTINCT review_id, user_id, product_id FROM '{folder}/reviews.parquet'
          WHERE score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 1 AND 5)
        GROUP BY product_id""").fetchall())
    assert got.keys() == exact.keys()
    for product, n in exact.items():
        assert abs(got[product] - n) <= max(2, 0.05 * n)
        if n == 1:
            assert got[product] == 1


def test_feature_vectors_match_a_python_rebuild(spark, data_root):
    folder = f"{data_root}/sf0.1"
    prepared = listings.clean_rows(spark, folder)
    feats = listings.listing_features(prepared)
    index = listings.category_index(prepared.clean, listings.CATEGORY_COLUMNS).collect()
    slots = {(r["column_name"], r["value"]): r["one_hot_slot"] for r in index}
    width = {c: sum(1 for r in index if r["column_name"] == c) - 1 for c in listings.CATEGORY_COLUMNS}
    names = prepared.vocabulary.names
    assert names, "the sf0.1 vocabulary has frequent tokens"
    for row in feats.rows.limit(200).collect():
        want = [float(row[c]) for c in listings.FEATURE_NUMBERS]
        for c in listings.CATEGORY_COLUMNS:
            part = [0.0] * width[c]
            slot = slots[(c, row[c])]
            if slot is not None:
                part[slot] = 1.0
            want += part
        want += [1.0 if n in row["amenity_flags"] else 0.0 for n in names]
        want.append(float(row["price"]))
        assert row["features"] == want
