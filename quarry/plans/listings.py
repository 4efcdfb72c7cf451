"""Listing jobs: stage the raw snapshot, clean and type it, profile it and encode it.

The raw snapshot holds every column as text. Cleaning parses numbers leniently, keeps
complete rows with a non-zero price, and adds amenity flags from a token vocabulary
fitted over the distinct amenity texts. Everything downstream (profiles, category
dictionaries, features, segments, serving tables) starts from the clean rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import HASH_RANGE, seeded_hash
from quarry.functions.parse import parse_double, parse_price, parse_whole
from quarry.operators import profiling
from quarry.operators.encoding import CategoryDictionaries, category_index, feature_vector
from quarry.operators.vocabulary import Vocabulary, fit_vocabulary, token_flags, token_frequency, vocabulary_table
from quarry.plans import sqltext
from quarry.session import new_table_location, table_location
from quarry.sources.tables import read_table, replace_table

# The 34 text columns of a staged listing snapshot, in staging order.
LISTING_COLUMNS = [
    "id", "listing_url", "scrape_id", "last_scraped", "name", "description", "host_id",
    "host_name", "host_since", "host_is_superhost", "host_response_rate",
    "neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "bed_type",
    "amenities", "price", "weekly_price", "cleaning_fee", "minimum_nights", "availability_365",
    "number_of_reviews", "review_scores_rating", "cancellation_policy", "instant_bookable",
    "calculated_host_listings_count", "reviews_per_month",
]

# The five category columns that are one-hot encoded, in feature order.
CATEGORY_COLUMNS = ["bed_type", "cancellation_policy", "neighbourhood_group_cleansed",
                    "property_type", "room_type"]

# Numeric columns of the clean table: (name, type).
CLEAN_NUMERIC = [("id", "bigint"), ("host_id", "bigint"), ("bathrooms", "double"),
                 ("bedrooms", "int"), ("beds", "int"), ("latitude", "double"),
                 ("longitude", "double"), ("price", "int")]

CLEAN_COLUMNS = [c for c, _ in CLEAN_NUMERIC] + CATEGORY_COLUMNS + ["amenity_flags"]

# Columns a clean row must have; the cleaning filter drops rows missing any of them.
REQUIRED_COLUMNS = [c for c, _ in CLEAN_NUMERIC] + CATEGORY_COLUMNS

# Suspect values reviewed by the quality report: (column, value).
DEFAULT_PROBES = [("bathrooms", 0.0), ("bathrooms", 50.0), ("beds", 36)]

DEFAULT_MIN_COUNT = 1000


# ---------------------------------------------------------------------------------------
# Staging

def stage_listings(raw: DataFrame) -> DataFrame:
    """Select the 34 listing columns as text; fail if any is missing. Values are untouched."""
    missing = [c for c in LISTING_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"listing snapshot lacks columns: {', '.join(missing)}")
    return raw.select([F.col(c).cast("string").alias(c) for c in LISTING_COLUMNS])


def ingest_listings(raw: DataFrame, staged_path: str) -> DataFrame:
    """Replace the staged listing table with the snapshot and return it as stored."""
    return replace_table(stage_listings(raw), staged_path)


def ingest_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The listing snapshot staged as text, replacing the staged table."""
    raw = read_table(spark, folder, "listings")
    return ingest_listings(raw, new_table_location(spark, "listings", "staged"))


INGEST_LISTINGS_SQL = f"SELECT {', '.join(LISTING_COLUMNS)} FROM listings"


# ---------------------------------------------------------------------------------------
# Cleaning

def amenity_counts(raw: DataFrame) -> DataFrame:
    """Token occurrences over the distinct non-null amenity texts of the raw snapshot."""
    return token_frequency(raw, "amenities", over="distinct")


def fit_amenity_vocabulary(raw: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> Vocabulary:
    return fit_vocabulary(amenity_counts(raw), min_count)


def clean_listings(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Typed, complete listings with a non-zero price and amenity flags; repeats stay.

    All parsing, filtering and flagging is one projection and one filter over the scan,
    so the whole step runs in a single generated-code stage with no shuffle.
    """
    typed = raw.select(
        parse_whole(F.col("id"), "bigint").alias("id"),
        parse_whole(F.col("host_id"), "bigint").alias("host_id"),
        parse_double(F.col("bathrooms")).alias("bathrooms"),
        parse_whole(F.col("bedrooms"), "int").alias("bedrooms"),
        parse_whole(F.col("beds"), "int").alias("beds"),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
        parse_price(F.col("price")).alias("price"),
        *[F.col(c) for c in CATEGORY_COLUMNS],
        token_flags(F.col("amenities"), vocabulary).alias("amenity_flags"),
    )
    cond = F.col("price") != 0
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


@dataclass
class PreparedListings:
    clean: DataFrame
    vocabulary: Vocabulary


def prepare_listings(raw: DataFrame, min_count: int = DEFAULT_MIN_COUNT,
                     vocabulary: Vocabulary | None = None) -> PreparedListings:
    """Fit the amenity vocabulary (unless given) and clean the snapshot with it."""
    vocab = vocabulary if vocabulary is not None else fit_amenity_vocabulary(raw, min_count)
    return PreparedListings(clean_listings(raw, vocab), vocab)


def prepare_listings_job(spark: SparkSession, folder: str,
                         min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Clean the snapshot, store the vocabulary for reuse and write the clean table."""
    raw = read_table(spark, folder, "listings")
    prepared = prepare_listings(raw, min_count)
    replace_table(prepared.vocabulary.to_frame(spark), table_location(spark, "listings", "vocabulary"))
    return replace_table(prepared.clean, new_table_location(spark, "listings", "clean"))


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """A stored vocabulary, for cleaning new snapshots exactly like the fitted one."""
    return Vocabulary.from_frame(spark.read.parquet(path))


def clean_rows(spark: SparkSession, folder: str, min_count: int = DEFAULT_MIN_COUNT) -> PreparedListings:
    return prepare_listings(read_table(spark, folder, "listings"), min_count)


def _sql_vocabulary() -> str:
    return f"""
    SELECT token, count(*) AS occurrences
    FROM (SELECT unnest(string_split(CASE WHEN length(t) >= 2 THEN substr(t, 2, length(t) - 2)
                                          ELSE '' END, ',')) AS token
          FROM (SELECT DISTINCT amenities AS t FROM listings WHERE amenities IS NOT NULL))
    WHERE token <> ''
    GROUP BY token"""


def _sql_clean(min_count: int) -> str:
    numeric = ",\n           ".join(
        (sqltext.parse_price("price") if c == "price" else
         sqltext.parse_double(c) if t == "double" else
         sqltext.parse_whole(c, "BIGINT" if t == "bigint" else "INTEGER")) + f" AS {c}"
        for c, t in CLEAN_NUMERIC)
    required = " AND ".join(f"{c} IS NOT NULL" for c in [c for c, _ in CLEAN_NUMERIC] + CATEGORY_COLUMNS)
    return f"""
    WITH counts AS ({_sql_vocabulary()}),
    vocab AS (SELECT token, {sqltext.token_name('token')} AS name FROM counts WHERE occurrences >= {min_count}),
    typed AS (
    SELECT {numeric},
           {', '.join(CATEGORY_COLUMNS)},
           amenities AS _amenities
    FROM listings)
    SELECT {', '.join(c for c, _ in CLEAN_NUMERIC)}, {', '.join(CATEGORY_COLUMNS)},
           coalesce((SELECT list(v.name ORDER BY v.name, v.token) FROM vocab v
                     WHERE contains(typed._amenities, v.token)), []::VARCHAR[]) AS amenity_flags
    FROM typed
    WHERE price <> 0 AND {required}"""


PREPARE_LISTINGS_SQL = _sql_clean(DEFAULT_MIN_COUNT)


# ---------------------------------------------------------------------------------------
# Vocabulary, domains and dictionaries

def amenity_vocabulary_job(spark: SparkSession, folder: str,
                           min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Token counts over distinct amenity texts with the fitted frequent-token vocabulary."""
    raw = read_table(spark, folder, "listings")
    counts = amenity_counts(raw)
    vocab = fit_vocabulary(counts, min_count)
    return vocabulary_table(counts, vocab, min_count)


AMENITY_VOCABULARY_SQL = f"""
WITH counts AS ({_sql_vocabulary()})
SELECT token, CAST(occurrences AS BIGINT) AS occurrences, {sqltext.token_name('token')} AS name,
       occurrences >= {DEFAULT_MIN_COUNT} AS frequent,
       CASE WHEN occurrences >= {DEFAULT_MIN_COUNT}
            THEN CAST(row_number() OVER (PARTITION BY occurrences >= {DEFAULT_MIN_COUNT}
                                         ORDER BY occurrences, token) AS INTEGER) END AS vocab_position
FROM counts"""


def describe_clean_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every column of the clean listings, text columns included."""
    clean = clean_listings(read_table(spark, folder, "listings"), Vocabulary(()))
    return profiling.describe_columns(clean, [c for c, _ in CLEAN_NUMERIC] + CATEGORY_COLUMNS)


def _sql_description(column: str, number: bool) -> str:
    numbers = [f"{f}({column})" if number else "NULL" for f in ("avg", "stddev_samp", "min", "max")]
    texts = ["NULL" if number else f"{f}({column})" for f in ("min", "max")]
    names = ("mean", "stddev", "min_number", "max_number")
    return (f"SELECT '{column}' AS column_name, count({column}) AS count, "
            + ", ".join(f"CAST({v} AS DOUBLE) AS {n}" for v, n in zip(numbers, names))
            + f", CAST({texts[0]} AS VARCHAR) AS min_text, CAST({texts[1]} AS VARCHAR) AS max_text FROM clean")


DESCRIBE_CLEAN_LISTINGS_SQL = f"WITH clean AS ({PREPARE_LISTINGS_SQL}) " + " UNION ALL ".join(
    [_sql_description(c, True) for c, _ in CLEAN_NUMERIC] + [_sql_description(c, False) for c in CATEGORY_COLUMNS])


def category_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of each category column of the clean listings."""
    clean = clean_rows(spark, folder).clean
    return profiling.category_domains(clean, CATEGORY_COLUMNS).select(
        "column_name", "value", F.col("rows").cast("bigint").alias("rows"))


def _sql_category_values() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM clean" for c in CATEGORY_COLUMNS)


CATEGORY_DOMAINS_SQL = f"""
WITH clean AS ({PREPARE_LISTINGS_SQL})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM ({_sql_category_values()})
WHERE value IS NOT NULL
GROUP BY column_name, value"""


def category_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered index and one-hot slot per category value."""
    clean = clean_rows(spark, folder).clean
    return category_index(clean, CATEGORY_COLUMNS).select(
        "column_name", "value", F.col("rows").cast("bigint").alias("rows"),
        "category_index", "one_hot_slot")


CATEGORY_INDEX_SQL = f"""
WITH domains AS ({CATEGORY_DOMAINS_SQL}),
ranked AS (
  SELECT column_name, value, rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER)
           AS category_index,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM domains)
SELECT column_name, value, rows, category_index,
       CASE WHEN category_index < n - 1 THEN category_index END AS one_hot_slot
FROM ranked"""


# ---------------------------------------------------------------------------------------
# Features

@dataclass
class ListingFeatures:
    rows: DataFrame            # clean rows with a `features` array<double> column
    dictionaries: CategoryDictionaries
    vocabulary: Vocabulary


FEATURE_NUMBERS = ["bathrooms", "bedrooms", "beds", "latitude", "longitude"]


def listing_features(prepared: PreparedListings) -> ListingFeatures:
    """Numbers, one-hot categories, amenity flags in vocabulary order, then price."""
    index = category_index(prepared.clean, CATEGORY_COLUMNS)
    dictionaries = CategoryDictionaries.from_frame(index, CATEGORY_COLUMNS)
    features = feature_vector(FEATURE_NUMBERS, dictionaries, prepared.vocabulary,
                              "amenity_flags", ["price"])
    return ListingFeatures(prepared.clean.withColumn("features", features), dictionaries,
                           prepared.vocabulary)


def listing_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The unscaled feature vector of every clean listing."""
    feats = listing_features(clean_rows(spark, folder))
    return feats.rows.select("id", "host_id", "features")


# ---------------------------------------------------------------------------------------
# Quality record

def listing_quality_report(clean: DataFrame, probes=DEFAULT_PROBES) -> DataFrame:
    """Nulls, statistics, category domain sizes, duplicate rows and probe hits, long form."""
    figures = profiling.quality_figures(
        clean, CLEAN_COLUMNS, [c for c, _ in CLEAN_NUMERIC], CATEGORY_COLUMNS, probes)
    dups = profiling.duplicate_row_count(clean, CLEAN_COLUMNS).select(
        F.lit("duplicate_rows").alias("check"), F.lit("*").alias("column_name"),
        F.col("duplicates").cast("double").alias("value"))
    return figures.unionByName(dups)


def listing_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, statistics, domain sizes, duplicate rows and suspect values of clean listings."""
    return listing_quality_report(clean_rows(spark, folder).clean)


def _sql_quality() -> str:
    parts = [f"SELECT 'nulls' AS check, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) AS value FROM clean"
             for c in CLEAN_COLUMNS]
    for c, _ in CLEAN_NUMERIC:
        parts += [f"SELECT 'count', '{c}', CAST(count({c}) AS DOUBLE) FROM clean",
                  f"SELECT 'mean', '{c}', avg({c}) FROM clean",
                  f"SELECT 'stddev', '{c}', stddev_samp({c}) FROM clean",
                  f"SELECT 'min', '{c}', CAST(min({c}) AS DOUBLE) FROM clean",
                  f"SELECT 'max', '{c}', CAST(max({c}) AS DOUBLE) FROM clean"]
    parts += [f"SELECT 'distinct', '{c}', CAST(count(DISTINCT {c}) AS DOUBLE) FROM clean" for c in CATEGORY_COLUMNS]
    parts += ["SELECT 'duplicate_rows', '*', CAST((SELECT count(*) FROM clean) - "
              f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(CLEAN_COLUMNS)} FROM clean)) AS DOUBLE)"]
    for c, v in DEFAULT_PROBES:
        parts.append(f"SELECT 'suspect', '{profiling.probe_label(c, v)}', "
                     f"CAST(count(*) FILTER (WHERE {c} = {v}) AS DOUBLE) FROM clean")
    return "\nUNION ALL ".join(parts)


LISTING_QUALITY_REPORT_SQL = f"WITH clean AS ({PREPARE_LISTINGS_SQL})\n{_sql_quality()}"


def schema_report(clean: DataFrame) -> DataFrame:
    """Position, name, type and nullability of each clean column, in table order.

    A column can hold null only if the cleaning filter does not require it and its
    expression can produce null; Spark's logical schema does not narrow nullability
    after a compound filter, so the filter's rule is applied here.
    """
    fields = [(name, dtype, nullable and name not in REQUIRED_COLUMNS)
              for name, dtype, nullable in profiling.schema_fields(clean.select(*CLEAN_COLUMNS))]
    return profiling.schema_table(clean.sparkSession, fields)


def schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and nullability of the clean listing columns."""
    return schema_report(clean_rows(spark, folder).clean)


SCHEMA_REPORT_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, false AS nullable"
    for i, (c, t) in enumerate(CLEAN_NUMERIC + [(c, "string") for c in CATEGORY_COLUMNS]
                               + [("amenity_flags", "array<string>")]))


def column_null_profile_job(spark: SparkSession, folder: str, max_null_fraction: float = 0.5) -> DataFrame:
    """Null rows and fraction per raw listing column, flagging sparse columns."""
    staged = stage_listings(read_table(spark, folder, "listings"))
    return profiling.sparse_columns(staged, max_null_fraction, LISTING_COLUMNS)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_fraction,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) > 0.5 AS sparse FROM listings"""
    for c in LISTING_COLUMNS)


def column_value_profile_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first `n` distinct values of every raw listing column with their counts."""
    staged = stage_listings(read_table(spark, folder, "listings"))
    return profiling.column_value_profile(staged, LISTING_COLUMNS, n).select(
        "column_name", F.col("position").cast("int").alias("position"), "value",
        F.col("rows").cast("bigint").alias("rows"))


COLUMN_VALUE_PROFILE_SQL = f"""
WITH v AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM listings" for c in LISTING_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY column_name, value),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) AS INTEGER)
             AS position, value, CAST(rows AS BIGINT) AS rows FROM c)
SELECT * FROM r WHERE position <= 20"""


def probe_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings at suspect values, one row per matching probe."""
    clean = clean_rows(spark, folder).clean
    return profiling.probe_rows(clean, DEFAULT_PROBES, ["id", "host_id", "bathrooms", "beds", "price"])


PROBE_OUTLIERS_SQL = f"""
WITH clean AS ({PREPARE_LISTINGS_SQL})
{' UNION ALL '.join(f"SELECT '{profiling.probe_label(c, v)}' AS probe, id, host_id, bathrooms, beds, price FROM clean WHERE {c} = {v}" for c, v in DEFAULT_PROBES)}"""


# ---------------------------------------------------------------------------------------
# Splits, hosts

def split_by_key(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 18) -> DataFrame:
    """Add split = 'train' or 'test' from a seeded hash of `key`: rows sharing a key stay
    together and the draw is independent of partitioning."""
    threshold = int(round(test_fraction * HASH_RANGE))
    h = seeded_hash(seed, F.col(key))
    return df.withColumn("split", F.when(h < F.lit(threshold), F.lit("test")).otherwise(F.lit("train")))


def split_listings_job(spark: SparkSession, folder: str, seed: int = 18) -> DataFrame:
    """Seeded 80/20 train/test split of clean listings by id."""
    clean = clean_rows(spark, folder).clean
    return split_by_key(clean, "id", 0.2, seed).select("id", "host_id", "price", "split")


SPLIT_LISTINGS_SQL = f"""
WITH clean AS ({PREPARE_LISTINGS_SQL})
SELECT id, host_id, price,
       CASE WHEN {sqltext.seeded_hash(18, 'id')} < {int(round(0.2 * HASH_RANGE))} THEN 'test' ELSE 'train' END AS split
FROM clean"""


def hosts_with_min_listings(clean: DataFrame, min_listings: int = 5) -> DataFrame:
    """host_id and its clean row count, for hosts with at least `min_listings` rows."""
    return (clean.groupBy("host_id").agg(F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") >= min_listings))


def hosts_with_min_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts with at least five clean listings and their listing counts."""
    return hosts_with_min_listings(clean_rows(spark, folder).clean)


HOSTS_WITH_MIN_LISTINGS_SQL = f"""
WITH clean AS ({PREPARE_LISTINGS_SQL})
SELECT host_id, count(*) AS listings FROM clean GROUP BY host_id HAVING count(*) >= 5"""


def sample_keys(df: DataFrame, key: str, n: int = 5, seed: int = 0) -> DataFrame:
    """n distinct keys drawn without replacement: the n smallest seeded hashes.

    A fixed function of the seed and the key set; every key is equally likely over seeds.
    Spark plans the ordered limit as a partial top-n in each task, so no task sorts all keys.
    """
    keys = df.select(key).distinct()
    return keys.orderBy(seeded_hash(seed, F.col(key)), F.col(key)).limit(n)


def sample_hosts_job(spark: SparkSession, folder: str, n: int = 5, seed: int = 0) -> DataFrame:
    """A seeded sample of hosts with at least five listings."""
    hosts = hosts_with_min_listings(clean_rows(spark, folder).clean)
    return sample_keys(hosts, "host_id", n, seed)


SAMPLE_HOSTS_SQL = f"""
WITH hosts AS ({HOSTS_WITH_MIN_LISTINGS_SQL})
SELECT host_id FROM hosts ORDER BY {sqltext.seeded_hash(0, 'host_id')}, host_id LIMIT 5"""


# ---------------------------------------------------------------------------------------
# Price overview

def listing_price_by_region(clean: DataFrame) -> DataFrame:
    """Clean listings, distinct hosts and price statistics per region and room type."""
    return clean.groupBy("neighbourhood_group_cleansed", "room_type").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("host_id").alias("hosts"),
        F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))


def listing_price_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing, host and price figures per region and room type."""
    return listing_price_by_region(clean_rows(spark, folder).clean)


LISTING_PRICE_BY_REGION_SQL = f"""
WITH clean AS ({PREPARE_LISTINGS_SQL})
SELECT neighbourhood_group_cleansed, room_type, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM clean GROUP BY neighbourhood_group_cleansed, room_type"""


# ---------------------------------------------------------------------------------------
# Latest snapshot per listing

def latest_listing_snapshot(raw: DataFrame) -> DataFrame:
    """One row per listing id: the row of its latest scrape (greatest last_scraped, then
    scrape_id, then price text, in binary order) and how many rows carried the id.

    `max` over a struct is a partial aggregate, so an id repeated on a large share of all
    rows is combined map-side instead of gathered in one task.
    """
    latest = F.max(F.struct("last_scraped", "scrape_id", "price")).alias("_latest")
    grouped = raw.groupBy("id").agg(latest, F.count(F.lit(1)).alias("rows"))
    return grouped.select("id", F.col("_latest.last_scraped").alias("last_scraped"),
                          F.col("_latest.scrape_id").alias("scrape_id"), F.col("_latest.price").alias("price"),
                          "rows")


def latest_listing_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest scrape of every listing id and how many rows carried it."""
    return latest_listing_snapshot(read_table(spark, folder, "listings"))


LATEST_LISTING_SNAPSHOT_SQL = """
SELECT id, last_scraped, scrape_id, price, rows FROM (
  SELECT id, last_scraped, scrape_id, price, count(*) OVER (PARTITION BY id) AS rows,
         row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, scrape_id DESC, price DESC NULLS LAST) AS pick
  FROM listings)
WHERE pick = 1"""
