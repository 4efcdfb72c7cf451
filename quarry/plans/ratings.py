"""Rating jobs: ingest reviews, deduplicate, build dense dictionaries, split, score, evaluate.

The chain follows the recommender's preparation: usable reviews, one mean score per
(user, product), users numbered in sorted order and products by first appearance in the
user-sorted list, an exact 90/10 split, and factor-table scoring with error and
confusion metrics. Stand-in factors (m_u + m_p - g as a rank-3 dot product) exercise
scoring and metrics with exactly known values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.operators import ratings as R
from quarry.operators.keywords import keywords, text_tasks
from quarry.plans import sqltext
from quarry.session import checkpoint_root, new_table_location
from quarry.sources.tables import read_table

DEFAULT_TRAIN_FRACTION = 0.9
DEFAULT_SPLIT_SEED = 0
TOP_N = 6


# ---------------------------------------------------------------------------------------
# Ingestion

def ingest_reviews(reviews: DataFrame, store: str) -> DataFrame:
    """Write deduplicated reviews partitioned by quality ('usable' rows form the rating
    table, the rest the quarantine) in one pass, and return the rating table."""
    flagged = R.flag_reviews(reviews)
    flagged.write.mode("overwrite").partitionBy("quality").parquet(store)
    spark = reviews.sparkSession
    return (spark.read.schema(flagged.schema).parquet(store).where(F.col("quality") == "usable")
            .select(*R.RATING_COLUMNS))


def ingest_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Usable reviews stored as the rating table; the rest quarantined."""
    return ingest_reviews(read_table(spark, folder, "reviews"), new_table_location(spark, "reviews", "ingested"))


def usable_ratings(spark: SparkSession, folder: str, table: str = "reviews") -> DataFrame:
    """The rows ingest_reviews keeps, computed without writing."""
    flagged = R.flag_reviews(read_table(spark, folder, table))
    return flagged.where(F.col("quality") == "usable").select(*R.RATING_COLUMNS)


INGEST_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, product_id, score, review_time FROM reviews
WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 1 AND score <= 5"""


def duplicate_rating_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, distinct (user, product) pairs and their difference."""
    return profiling.duplicate_key_count(usable_ratings(spark, folder), ["user_id", "product_id"])


DUPLICATE_RATING_COUNT_SQL = f"""
WITH r AS ({INGEST_REVIEWS_SQL})
SELECT CAST(count(*) AS BIGINT) AS ratings,
       CAST((SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM r)) AS BIGINT) AS distinct_pairs,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, product_id FROM r)) AS BIGINT) AS duplicates
FROM r"""


def dedup_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and review count per (user, product)."""
    return R.dedup_ratings(usable_ratings(spark, folder))


DEDUP_RATINGS_SQL = f"""
WITH r AS ({INGEST_REVIEWS_SQL})
SELECT user_id, product_id, avg(score) AS score, count(*) AS reviews FROM r GROUP BY user_id, product_id"""


def approx_distinct_raters(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct users per product with HyperLogLog sketches of 2^precision registers,
    merged map-side, so the hottest product costs one fixed-size sketch per task.

    A sketch grows with the users it has seen, so the many products with few raters take little memory.
    """
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))  # sketches pass over empty strings
    return ratings.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, F.lit(precision))).alias("raters"))


def approx_distinct_raters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per product."""
    return approx_distinct_raters(usable_ratings(spark, folder))


# ---------------------------------------------------------------------------------------
# Dictionaries and encoding

def user_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users numbered 1..U in binary key order."""
    return R.user_dictionary(R.dedup_ratings(usable_ratings(spark, folder)))


USER_DICTIONARY_SQL = f"""
WITH d AS ({DEDUP_RATINGS_SQL})
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS user_index
FROM (SELECT DISTINCT user_id FROM d)"""


def product_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products numbered 1..I by first appearance in the user-sorted list."""
    return R.product_dictionary(R.dedup_ratings(usable_ratings(spark, folder)))


PRODUCT_DICTIONARY_SQL = f"""
WITH d AS ({DEDUP_RATINGS_SQL}),
f AS (SELECT product_id, min(user_id) AS first_user FROM d GROUP BY product_id)
SELECT product_id, first_user,
       CAST(row_number() OVER (ORDER BY first_user, product_id) AS INTEGER) AS product_index
FROM f"""


def encoded_ratings(spark: SparkSession, folder: str, table: str = "reviews") -> DataFrame:
    """Deduplicated, dictionary-encoded ratings, written once to the checkpoint folder.

    Scoring, splitting and evaluation all read this table several times; materialising it
    keeps them from re-reading and re-aggregating the raw reviews for every action.
    """
    checkpoint_root(spark)
    pairs = R.dedup_ratings(usable_ratings(spark, folder, table)).checkpoint()
    return R.encode_ratings(pairs, R.user_dictionary(pairs), R.product_dictionary(pairs)).checkpoint()


def encode_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated ratings with dictionary numbers for user and product."""
    return encoded_ratings(spark, folder)


ENCODE_RATINGS_SQL = f"""
WITH d AS ({DEDUP_RATINGS_SQL}),
u AS ({USER_DICTIONARY_SQL}),
p AS ({PRODUCT_DICTIONARY_SQL})
SELECT u.user_index, p.product_index, d.score
FROM d JOIN u USING (user_id) JOIN p USING (product_id)"""


def split_ratings(encoded: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION,
                  seed: int = DEFAULT_SPLIT_SEED) -> DataFrame:
    return R.split_exact(encoded, ["user_index", "product_index"], fraction, seed).select(
        "user_index", "product_index", "score", "split")


def split_ratings_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly floor(0.9 n) encoded ratings marked for training."""
    return split_ratings(encoded_ratings(spark, folder))


def _sql_split(fraction: float, seed: int) -> str:
    return f"""
WITH e AS ({ENCODE_RATINGS_SQL}),
h AS (SELECT *, {sqltext.seeded_hash(seed, 'user_index', 'product_index')} AS _h FROM e),
r AS (SELECT *, row_number() OVER (ORDER BY _h, user_index, product_index) AS _rank,
             count(*) OVER () AS _n FROM h)
SELECT user_index, product_index, score,
       CASE WHEN _rank <= floor(CAST({fraction!r} AS DOUBLE) * _n) THEN 'train' ELSE 'test' END AS split
FROM r"""


SPLIT_RATINGS_EXACT_SQL = _sql_split(DEFAULT_TRAIN_FRACTION, DEFAULT_SPLIT_SEED)


# ---------------------------------------------------------------------------------------
# Stand-in factors, prediction and metrics

def standin_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-3 factors whose dot product is m_u + m_p - g."""
    factors, _ = R.standin_factors(encoded_ratings(spark, folder))
    return factors


STAND_IN_FACTORS_SQL = f"""
WITH e AS ({ENCODE_RATINGS_SQL}),
g AS (SELECT avg(score) AS g FROM e)
SELECT 'user' AS kind, user_index AS index, [avg(score), 1.0::DOUBLE, -(SELECT g FROM g)] AS features
FROM e GROUP BY user_index
UNION ALL
SELECT 'item' AS kind, product_index AS index, [1.0::DOUBLE, avg(score), 1.0::DOUBLE] AS features
FROM e GROUP BY product_index"""


def predicted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    encoded = encoded_ratings(spark, folder)
    factors, g = R.standin_factors(encoded)
    return R.predict_pairs(encoded, factors, g).select("user_index", "product_index", "score", "prediction")


def predict_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dot-product predictions for every rated pair from the stand-in factors."""
    return predicted_ratings(spark, folder)


def _sql_dot(a: str, b: str, rank: int = 3) -> str:
    return "0.0::DOUBLE" + "".join(f" + {a}[{i + 1}] * {b}[{i + 1}]" for i in range(rank))


PREDICT_RATINGS_SQL = f"""
WITH e AS ({ENCODE_RATINGS_SQL}),
f AS ({STAND_IN_FACTORS_SQL}),
g AS (SELECT avg(score) AS g FROM e)
SELECT e.user_index, e.product_index, e.score,
       coalesce({_sql_dot('u.features', 'p.features')}, (SELECT g FROM g)) AS prediction
FROM e LEFT JOIN (SELECT * FROM f WHERE kind = 'user') u ON u.index = e.user_index
       LEFT JOIN (SELECT * FROM f WHERE kind = 'item') p ON p.index = e.product_index"""


def rating_mae_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of the stand-in predictions, with and without infinite errors."""
    return R.mae(predicted_ratings(spark, folder))


def _sql_mae(source: str) -> str:
    return f"""
SELECT count(*) FILTER (WHERE ok) AS pairs,
       avg(abs(score - prediction)) FILTER (WHERE ok) AS mae,
       avg(abs(score - prediction)) FILTER (WHERE ok AND isfinite(abs(score - prediction))) AS mae_finite
FROM (SELECT *, score IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(score) AND NOT isnan(prediction) AS ok
      FROM ({source}))"""


RATING_MAE_SQL = _sql_mae(PREDICT_RATINGS_SQL)


def rating_confusion_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and rates of the stand-in predictions at 'liked' = 3."""
    return R.confusion(predicted_ratings(spark, folder))


def _sql_confusion(source: str, like: float = 3.0) -> str:
    return f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE ok AND score >= {like} AND prediction >= {like}) AS tp,
         count(*) FILTER (WHERE ok AND score < {like} AND prediction >= {like}) AS fp,
         count(*) FILTER (WHERE ok AND score < {like} AND prediction < {like}) AS tn,
         count(*) FILTER (WHERE ok AND score >= {like} AND prediction < {like}) AS fn
  FROM (SELECT *, score IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(score) AND NOT isnan(prediction) AS ok
        FROM ({source})))
SELECT tp, fp, tn, fn, tp + fp + tn + fn AS total,
       round(100.0::DOUBLE * (tp + tn) / NULLIF(tp + fp + tn + fn, 0), 1) AS accuracy,
       round(100.0::DOUBLE * tp / NULLIF(tp + fp, 0), 1) AS precision,
       round(100.0::DOUBLE * tp / NULLIF(tp + fn, 0), 1) AS recall
FROM c"""


RATING_CONFUSION_METRICS_SQL = _sql_confusion(PREDICT_RATINGS_SQL)


def top_n_recommendations_job(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The six best products of every user under the stand-in factors."""
    factors, _ = R.standin_factors(encoded_ratings(spark, folder))
    return R.top_n_all_users(factors, n)


TOP_N_RECOMMENDATIONS_SQL = f"""
WITH f AS ({STAND_IN_FACTORS_SQL}),
s AS (SELECT u.index AS user_index, p.index AS product_index, {_sql_dot('u.features', 'p.features')} AS prediction
      FROM (SELECT * FROM f WHERE kind = 'user') u, (SELECT * FROM f WHERE kind = 'item') p),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_index ORDER BY prediction DESC, product_index) AS INTEGER) AS rank
      FROM s)
SELECT user_index, rank, product_index, prediction FROM r WHERE rank <= {TOP_N}"""


def most_active_user(encoded: DataFrame) -> int:
    """The user with the most rated products (ties to the smaller index): a demonstration key."""
    row = (encoded.groupBy("user_index").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("user_index")).limit(1).collect())
    return int(row[0]["user_index"])


def score_products_for_user_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every product scored and ranked for the most active reviewer."""
    encoded = encoded_ratings(spark, folder)
    factors, _ = R.standin_factors(encoded)
    return R.score_items_for_user(factors, most_active_user(encoded))


SCORE_PRODUCTS_FOR_USER_SQL = f"""
WITH e AS ({ENCODE_RATINGS_SQL}),
f AS ({STAND_IN_FACTORS_SQL}),
target AS (SELECT user_index FROM e GROUP BY user_index ORDER BY count(*) DESC, user_index LIMIT 1),
s AS (SELECT p.index AS product_index, {_sql_dot('u.features', 'p.features')} AS prediction
      FROM (SELECT * FROM f WHERE kind = 'user' AND index = (SELECT user_index FROM target)) u,
           (SELECT * FROM f WHERE kind = 'item') p)
SELECT product_index, prediction,
       CAST(row_number() OVER (ORDER BY prediction DESC, product_index) AS INTEGER) AS rank
FROM s"""


# ---------------------------------------------------------------------------------------
# Hold-out evaluation

def holdout_predictions(split: DataFrame) -> DataFrame:
    """Test rows predicted by the train-only stand-in model: m_u + m_p - g when both the
    user and the product occur in train, otherwise g."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    g = train.agg(F.avg("score").alias("g")).first()["g"]
    m_u = train.groupBy("user_index").agg(F.avg("score").alias("_mu"))
    m_p = train.groupBy("product_index").agg(F.avg("score").alias("_mp"))
    joined = test.join(m_u, "user_index", "left").join(m_p, "product_index", "left")
    g_lit = F.lit(g).cast("double")
    prediction = F.when(F.col("_mu").isNotNull() & F.col("_mp").isNotNull(),
                        F.col("_mu") + F.col("_mp") - g_lit).otherwise(g_lit)
    return joined.withColumn("prediction", prediction)


def holdout_evaluation(split: DataFrame, like: float = 3.0) -> DataFrame:
    """Test-pair count, MAE and confusion figures of the hold-out predictions, one pass."""
    preds = holdout_predictions(split)
    figures = preds.agg(F.count(F.lit(1)).alias("test_pairs"), *R.mae_aggregates(),
                        *R.confusion_aggregates(like=like))
    return figures.select("test_pairs", "mae", "tp", "fp", "tn", "fn",
                          *R.confusion_rates(with_total=False))


def holdout_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Error and confusion figures of a train-only model on the test ratings."""
    return holdout_evaluation(split_ratings(encoded_ratings(spark, folder)))


HOLDOUT_EVALUATION_SQL = f"""
WITH s AS ({SPLIT_RATINGS_EXACT_SQL}),
tr AS (SELECT * FROM s WHERE split = 'train'),
g AS (SELECT avg(score) AS g FROM tr),
mu AS (SELECT user_index, avg(score) AS mu FROM tr GROUP BY user_index),
mp AS (SELECT product_index, avg(score) AS mp FROM tr GROUP BY product_index),
p AS (
  SELECT t.score, CASE WHEN mu.mu IS NOT NULL AND mp.mp IS NOT NULL THEN mu.mu + mp.mp - (SELECT g FROM g)
                       ELSE (SELECT g FROM g) END AS prediction
  FROM (SELECT * FROM s WHERE split = 'test') t
  LEFT JOIN mu USING (user_index) LEFT JOIN mp USING (product_index)),
m AS ({_sql_mae('SELECT * FROM p')}),
c AS ({_sql_confusion('SELECT * FROM p')})
SELECT (SELECT count(*) FROM s WHERE split = 'test') AS test_pairs, m.mae, c.tp, c.fp, c.tn, c.fn,
       c.accuracy, c.precision, c.recall
FROM m, c"""



# ---------------------------------------------------------------------------------------
# Product summary

def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product over usable reviews: reviews, distinct raters, mean score, share of
    five-star scores and helpful votes over all votes.

    Distinct raters are counted exactly in two aggregation stages, (product, user) first
    and then per product, so a product holding a large share of all reviews is spread
    over many tasks instead of one.
    """
    usable = (reviews.dropDuplicates(["review_id"]).where(R.usable_score(F.col("score")))
              .select("product_id", "user_id", "score", "helpfulness_numerator", "helpfulness_denominator"))
    per_user = usable.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_sum"),
        F.count_if(F.col("score") == 5).alias("_five"),
        F.sum("helpfulness_numerator").alias("_helpful"), F.sum("helpfulness_denominator").alias("_votes"))
    per_product = per_user.groupBy("product_id").agg(
        F.sum("_n").alias("reviews"), F.count(F.lit(1)).alias("raters"),
        F.sum("_sum").alias("_sum"), F.sum("_five").alias("_five"),
        F.sum("_helpful").alias("_helpful"), F.sum("_votes").alias("_votes"))
    return per_product.select(
        "product_id", F.col("reviews").cast("bigint").alias("reviews"), F.col("raters").cast("bigint").alias("raters"),
        (F.col("_sum") / F.col("reviews")).alias("mean_score"),
        (F.col("_five") / F.col("reviews")).alias("five_star_share"),
        F.try_divide(F.col("_helpful").cast("double"), F.col("_votes").cast("double")).alias("helpful_share"))


def product_rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, exact raters, mean score and shares per product."""
    return product_rating_summary(read_table(spark, folder, "reviews"))


PRODUCT_RATING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE score IS NOT NULL AND NOT isnan(score) AND score >= 1 AND score <= 5)
SELECT product_id, count(*) AS reviews, count(DISTINCT user_id) AS raters, avg(score) AS mean_score,
       count(*) FILTER (WHERE score = 5) / count(*) AS five_star_share,
       CAST(sum(helpfulness_numerator) AS DOUBLE) / NULLIF(sum(helpfulness_denominator), 0) AS helpful_share
FROM r GROUP BY product_id"""


# ---------------------------------------------------------------------------------------
# Review texts

def product_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each product's reviews apart from those of other products."""
    reviews = read_table(spark, folder, "reviews").select("review_id", "product_id", "review_text")
    dealt = reviews.repartition(text_tasks(reviews), "review_id")  # copies of a review meet in one task
    return keywords(dealt.dropDuplicates(["review_id"]), "product_id", "review_text").withColumnRenamed("groups", "products")


PRODUCT_KEYWORDS_SQL = r"""
WITH unique_reviews AS (SELECT DISTINCT ON (review_id) product_id, review_text FROM reviews),
words AS (
  SELECT product_id, unnest(string_split_regex(
    translate(review_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
  FROM unique_reviews),
counts AS (SELECT product_id, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY ALL),
weights AS (
  SELECT *, occurrences * ln((SELECT count(DISTINCT product_id) FROM counts) / products) AS weight
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS products FROM counts)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY round(weight, 6) DESC, word) AS rank
  FROM weights WHERE weight > 0)
SELECT product_id, rank, word, occurrences, products, weight FROM ranked WHERE rank <= 10"""
