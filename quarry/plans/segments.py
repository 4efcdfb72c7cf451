"""Listing segmentation: k-means clusters of clean listings and their mean prices.

Two centre sources share one assignment path: centres fitted by k-means on the training
split, and stand-in centres fixed in advance (the feature vectors of the listings with
the smallest ids), which make assignment, summaries and silhouette checkable exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering
from quarry.plans import listings as L
from quarry.session import checkpoint_root, new_table_location
from quarry.sources.tables import read_table, replace_table

# Features of the stand-in segmentation, in vector order.
STANDIN_FEATURES = ["bathrooms", "bedrooms", "beds", "latitude", "longitude", "price"]
DEFAULT_K = 37


def standin_features():
    return [F.col(c).cast("double") for c in STANDIN_FEATURES]


def assign_fixed_centres(clean: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every clean row with its nearest stand-in centre and the squared distance to it."""
    centres = clustering.smallest_key_centres(clean, "id", STANDIN_FEATURES, k)
    return clustering.assign_nearest(clean, standin_features(), centres)


def assign_fixed_centres_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean listing labelled with its nearest stand-in centre."""
    assigned = assign_fixed_centres(L.clean_rows(spark, folder).clean)
    return assigned.select("id", "host_id", "price", "prediction", "distance")


def _sql_features(alias: str = "") -> list[str]:
    p = f"{alias}." if alias else ""
    return [f"CAST({p}{c} AS DOUBLE)" for c in STANDIN_FEATURES]


def _sql_distance() -> str:
    terms = [f"(CAST(r.{c} AS DOUBLE) - k.f{i}) * (CAST(r.{c} AS DOUBLE) - k.f{i})"
             for i, c in enumerate(STANDIN_FEATURES)]
    return " + ".join(terms)


ASSIGN_FIXED_CENTRES_SQL = f"""
WITH clean AS ({L.PREPARE_LISTINGS_SQL}),
rows AS (SELECT *, row_number() OVER () AS _rid FROM clean),
ids AS (SELECT DISTINCT id FROM clean ORDER BY id LIMIT {DEFAULT_K}),
firsts AS (
  SELECT id, min(({', '.join(_sql_features())})) AS v FROM clean WHERE id IN (SELECT id FROM ids) GROUP BY id),
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS c,
         {', '.join(f"v[{i + 1}] AS f{i}" for i in range(len(STANDIN_FEATURES)))}
  FROM firsts),
dist AS (SELECT r._rid, r.id, r.host_id, r.price, k.c, {_sql_distance()} AS d FROM rows r, centres k),
best AS (SELECT *, row_number() OVER (PARTITION BY _rid ORDER BY d, c) AS _pick FROM dist)
SELECT id, host_id, price, c AS prediction, d AS distance FROM best WHERE _pick = 1"""


def listing_cluster_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean price of each stand-in cluster."""
    assigned = assign_fixed_centres(L.clean_rows(spark, folder).clean)
    return clustering.cluster_summary(assigned)


LISTING_CLUSTER_SUMMARY_SQL = f"""
WITH a AS ({ASSIGN_FIXED_CENTRES_SQL})
SELECT prediction, count(*) AS listings, avg(price) AS average_price FROM a GROUP BY prediction"""


def listing_silhouette_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the stand-in clustering."""
    assigned = assign_fixed_centres(L.clean_rows(spark, folder).clean)
    return clustering.silhouette(assigned, standin_features())


LISTING_SILHOUETTE_SQL = f"""
WITH clean AS ({L.PREPARE_LISTINGS_SQL}),
rows AS (SELECT *, row_number() OVER () AS _rid FROM clean),
ids AS (SELECT DISTINCT id FROM clean ORDER BY id LIMIT {DEFAULT_K}),
firsts AS (
  SELECT id, min(({', '.join(_sql_features())})) AS v FROM clean WHERE id IN (SELECT id FROM ids) GROUP BY id),
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS c,
         {', '.join(f"v[{i + 1}] AS f{i}" for i in range(len(STANDIN_FEATURES)))}
  FROM firsts),
dist AS (SELECT r._rid, k.c, {_sql_distance()} AS d FROM rows r, centres k),
assigned AS (SELECT _rid, arg_min(c, (d, c)) AS c FROM dist GROUP BY _rid),
pts AS (SELECT a._rid, a.c, {', '.join(f"CAST(r.{c} AS DOUBLE) AS x{i}" for i, c in enumerate(STANDIN_FEATURES))}
        FROM assigned a JOIN rows r USING (_rid)),
sizes AS (SELECT c, count(*) AS n FROM pts GROUP BY c),
pair AS (
  SELECT p.\"_rid\" AS rid, p.c AS own, q.c AS other,
         sum({' + '.join(f'(p.x{i} - q.x{i}) * (p.x{i} - q.x{i})' for i in range(len(STANDIN_FEATURES)))}) AS total
  FROM pts p, pts q GROUP BY p._rid, p.c, q.c),
per_row AS (
  SELECT rid, own,
         max(CASE WHEN other = own THEN total / NULLIF(s.n - 1, 0) END) AS a,
         min(CASE WHEN other <> own THEN total / s.n END) AS b,
         max(CASE WHEN other = own THEN s.n END) AS own_n
  FROM pair JOIN sizes s ON s.c = pair.other GROUP BY rid, own),
scores AS (
  SELECT CASE WHEN own_n = 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM per_row)
SELECT CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(s) END AS silhouette FROM scores"""


# ---------------------------------------------------------------------------------------
# Fitted segmentation

def fitted_segments(spark: SparkSession, folder: str, k: int = DEFAULT_K, seed: int = 1,
                    split_seed: int = 18):
    """Features, 80/20 split by id, and k-means fitted on the training rows."""
    feats = L.listing_features(L.clean_rows(spark, folder))
    checkpoint_root(spark)
    rows = L.split_by_key(feats.rows, "id", 0.2, split_seed).checkpoint()  # the fit and all figures read them
    train = rows.where(F.col("split") == "train")
    model = clustering.fit_kmeans(train, "features", k=k, seed=seed)
    return rows, model


def kmeans_centres_job(spark: SparkSession, folder: str) -> DataFrame:
    """k-means centres (k 37, seed 1) fitted on the training split."""
    _, model = fitted_segments(spark, folder)
    return clustering.centres_table(spark, model)


def assign_fitted(rows: DataFrame, model) -> DataFrame:
    """Rows with the nearest fitted centre, computed by the model on vectors in the JVM."""
    from pyspark.ml.functions import array_to_vector

    vectors = rows.withColumn("_features", array_to_vector(F.col("features")))
    return model.transform(vectors)


def fitted_silhouette(assigned: DataFrame) -> float | None:
    """Squared-Euclidean silhouette of assigned rows; None when fewer than two clusters."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    if assigned.select("prediction").distinct().limit(2).count() < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol="_features", predictionCol="prediction",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assigned))


def segment_listings(rows: DataFrame, model) -> DataFrame:
    """Per cluster: centre, size over both splits, mean price, and the test silhouette."""
    spark = rows.sparkSession
    assigned = assign_fitted(rows, model)
    score = fitted_silhouette(assigned.where(F.col("split") == "test"))
    summary = clustering.cluster_summary(assigned)
    table = clustering.centres_table(spark, model)
    return (table.join(F.broadcast(summary), "prediction", "left")
            .select("prediction", F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
                    "average_price", "center", F.lit(score).cast("double").alias("test_silhouette")))


def segment_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted segmentation: centres, sizes, mean prices and test silhouette."""
    rows, model = fitted_segments(spark, folder)
    return segment_listings(rows, model)


def run_listing_analysis(spark: SparkSession, raw: DataFrame, store: str,
                         min_count: int = L.DEFAULT_MIN_COUNT, k: int = DEFAULT_K) -> DataFrame:
    """Stage, prepare, record quality, segment and publish cluster prices under `store`."""
    staged = L.ingest_listings(raw, f"{store}/staged")
    prepared = L.prepare_listings(staged, min_count)
    replace_table(prepared.vocabulary.to_frame(spark), f"{store}/vocabulary")
    clean = replace_table(prepared.clean, f"{store}/clean")
    replace_table(L.listing_quality_report(clean), f"{store}/quality_report")
    feats = L.listing_features(L.PreparedListings(clean, prepared.vocabulary))
    rows = L.split_by_key(feats.rows, "id", 0.2, 18)
    model = clustering.fit_kmeans(rows.where(F.col("split") == "train"), "features", k=k, seed=1)
    segments = replace_table(segment_listings(rows, model), f"{store}/segments")
    scored = assign_fitted(rows, model).select("id", "host_id", "price", "prediction")
    replace_table(scored, f"{store}/scored_listings")
    replace_table(segments.select("prediction", "average_price").where(F.col("average_price").isNotNull()),
                  f"{store}/cluster_averages")
    return segments


def run_listing_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The listing run end to end under this application's store."""
    return run_listing_analysis(spark, read_table(spark, folder, "listings"),
                                new_table_location(spark, "listing_analysis"))
