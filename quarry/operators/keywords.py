"""Words that set one group of texts apart from the others."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, least_partitions

#: Texts whose words a task counts together.
TASK_TEXTS = 50_000

#: Most widespread words, whose numbers of groups are sent to every task. Most word counts are theirs.
COMMON_WORDS = 10_000

#: ASCII characters other than a-z and 0-9 separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_words(text: Column) -> Column:
    """The words of a text with A-Z made lower case; other characters belong to words unchanged."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def text_tasks(texts: DataFrame) -> int:
    """Tasks that `texts` are dealt out to, so that each holds the words of about TASK_TEXTS."""
    return max(-(-texts.count() // TASK_TEXTS), texts.sparkSession.sparkContext.defaultParallelism)


def word_counts(texts: DataFrame, group: str, text: str, tasks: int) -> DataFrame:
    """How often each word occurs in a group's texts: a row (group, word, occurrences) for each.

    A group's texts meet in one task, which takes less room in a shuffle than the words of texts dealt
    out at random. Texts of a group that has more than a shuffle partition's even share stay where they
    are, and their counts are added up by word.
    """
    tasks *= 4  # smaller ones, as each holds its words' partial and total counts at once
    partitions = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks)
    sizes = texts.groupBy(F.col(group).alias("large")).count().checkpoint()
    share = (sizes.agg(F.sum("count")).first()[0] or 0) / partitions
    large = F.broadcast(sizes.where(F.col("count") > share).select("large"))  # fewer groups than partitions
    same = F.col(group).eqNullSafe(F.col("large"))

    def counted(some: DataFrame) -> DataFrame:
        words = some.select(group, F.explode(lower_words(F.col(text))).alias("word"))
        return words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("occurrences"))

    others = texts.join(large, same, "left_anti").repartition(tasks, group)
    return counted(others).unionByName(counted(texts.join(large, same, "left_semi")))


def with_groups(counts: DataFrame) -> DataFrame:
    """Word counts with `groups`, the number of rows that have the same word.

    Rows of common words stay where they are, however many there are; only the others are shuffled by word.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("groups")).checkpoint()
    common = F.broadcast(spread.orderBy(F.col("groups").desc(), "word").limit(COMMON_WORDS))
    return counts.join(common, "word").unionByName(counts.join(common, "word", "left_anti").join(spread, "word"))


def keywords(texts: DataFrame, group: str, text: str, n: int = 10) -> DataFrame:
    """The `n` words of highest weight for every value of `group`.

    The weight is occurrences in the group's texts * ln(groups / groups that have the word), so a
    word of all groups has none. A group with many texts makes no task large: its words are
    counted where they are read, and everything after works on one row for each group and word.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    tasks = text_tasks(texts)
    with least_partitions(spark, tasks):
        counts = word_counts(texts, group, text, tasks).checkpoint()
        groups = counts.select(group).distinct().count()
        weight = F.col("occurrences") * F.log(F.lit(float(groups)) / F.col("groups"))
        best = Window.partitionBy(group).orderBy(F.round(weight, 6).desc(), "word")
        return (with_groups(counts).where(F.col("groups") < groups)
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
                .select(group, "rank", "word", "occurrences", "groups", weight.alias("weight")).checkpoint())
