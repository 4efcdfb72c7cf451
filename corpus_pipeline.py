"""From raw documents to packed training sequences, in stages that are each written before the next.

Every stage takes all documents that the one before it kept, and returns them with the columns of
the documents table; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.content_sort import drop_exact_duplicates
from quarry.llm.mixing import mix_documents
from quarry.llm.neardup import drop_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import KEEP_SCORE, held_out, score_quality, train_quality_model
from quarry.llm.tables import written
from quarry.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    scored = score_quality(docs, model, "_quality_score")
    return scored.filter(scored["_quality_score"] >= KEEP_SCORE).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares, in shuffled order."""
    return mix_documents(docs, shards=int(spark.conf.get("spark.sql.shuffle.partitions")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 1024 ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
