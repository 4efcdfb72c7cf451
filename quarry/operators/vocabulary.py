"""Token vocabularies fitted from token-set text, and flags derived from them.

Counting runs on the executors (distinct texts, explode, grouped count with map-side
combine). Only the frequent tokens, which define the width of the feature vector, come
to the driver; `max_tokens` guards against a threshold so low that the vocabulary would
no longer be model-sized.

A small vocabulary is tested token by token in generated code. A large one is searched for
with an automaton, which finds all its tokens in one pass over a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.tokens import split_token_set, token_name
from quarry.session import ship_package

MAX_TOKENS = 1_000_000
#: Larger vocabularies are searched for with an automaton.
TESTED_TOKENS = 500

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("token", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("occurrences", T.LongType(), False),
    T.StructField("vocab_position", T.IntegerType(), False),
])


def token_frequency(df: DataFrame, col: str, over: str = "distinct") -> DataFrame:
    """(token, occurrences) over the distinct non-null texts of `col` (or over all rows)."""
    texts = df.select(F.col(col).alias("_text")).where(F.col("_text").isNotNull())
    if over == "distinct":
        texts = texts.distinct()
    elif over != "rows":
        raise ValueError("over must be 'distinct' or 'rows'")
    tokens = texts.select(F.explode(split_token_set(F.col("_text"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def _binary_key(token: str) -> bytes:
    return token.encode("utf-8")


@dataclass(frozen=True)
class Vocabulary:
    """Frequent tokens in vocabulary order: ascending occurrences, ties by token (binary)."""

    tokens: tuple[tuple[str, str, int], ...]  # (token, name, occurrences)

    @property
    def names(self) -> list[str]:
        return [name for _, name, _ in self.tokens]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(tok, name, occ, i + 1) for i, (tok, name, occ) in enumerate(self.tokens)]
        return spark.createDataFrame(rows, VOCABULARY_SCHEMA)

    @staticmethod
    def from_frame(df: DataFrame) -> "Vocabulary":
        rows = df.orderBy("vocab_position").collect()
        return Vocabulary(tuple((r["token"], r["name"], int(r["occurrences"])) for r in rows))


def fit_vocabulary(counts: DataFrame, min_count: int, max_tokens: int = MAX_TOKENS) -> Vocabulary:
    """Keep tokens with occurrences >= min_count and order them into a vocabulary."""
    frequent = (counts.where(F.col("occurrences") >= min_count)
                .select("token", token_name(F.col("token")).alias("name"), "occurrences")
                .limit(max_tokens + 1).collect())
    if len(frequent) > max_tokens:
        raise ValueError(f"more than {max_tokens} tokens occur {min_count} times or more; "
                         "raise min_count")
    ordered = sorted(frequent, key=lambda r: (r["occurrences"], _binary_key(r["token"])))
    return Vocabulary(tuple((r["token"], r["name"], int(r["occurrences"])) for r in ordered))


def vocabulary_table(counts: DataFrame, vocabulary: Vocabulary, min_count: int) -> DataFrame:
    """All counted tokens with name, frequent flag and vocab_position (null if infrequent)."""
    spark = counts.sparkSession
    positions = vocabulary.to_frame(spark).select("token", "vocab_position")
    return (counts.join(F.broadcast(positions), "token", "left")
            .select("token", F.col("occurrences").cast("bigint").alias("occurrences"),
                    token_name(F.col("token")).alias("name"),
                    (F.col("occurrences") >= min_count).alias("frequent"),
                    F.col("vocab_position").cast("int").alias("vocab_position")))


def token_flags(text: Column, vocabulary: Vocabulary, match: str = "substring") -> Column:
    """Ascending names of vocabulary tokens found in `text`; empty when `text` is null.

    `match='substring'` is a case-sensitive substring test on the raw token (so 'TV' is
    found in '"Cable TV"'); `match='exact'` requires the token as a whole set element.
    """
    by_name = sorted(vocabulary.tokens, key=lambda t: (_binary_key(t[1]), _binary_key(t[0])))
    if match not in ("substring", "exact"):
        raise ValueError("match must be 'substring' or 'exact'")
    if not by_name:
        return F.array().cast("array<string>")
    if len(by_name) > TESTED_TOKENS:
        return _found_tokens(text, [t for t, _, _ in by_name], [name for _, name, _ in by_name], match)
    if match == "substring":
        tests = [text.contains(F.lit(tok)) for tok, _, _ in by_name]
    else:
        elements = split_token_set(text)
        tests = [F.array_contains(elements, F.lit(tok)) for tok, _, _ in by_name]
    flags = [F.when(test, F.lit(name)) for test, (_, name, _) in zip(tests, by_name)]
    return F.array_compact(F.array(*flags))


@lru_cache(maxsize=4)
def _automaton(tokens: tuple[str, ...]):
    """Finds every token in a text, overlapping ones too, and gives its place in `tokens`."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for place, token in enumerate(tokens):
        automaton.add_word(token, place)
    automaton.make_automaton()
    return automaton


def _found_tokens(text: Column, tokens: list[str], names: list[str], match: str) -> Column:
    """Names of the tokens found in `text`, in the order given, by one pass over each text."""
    ship_package(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast((tuple(tokens), names))

    @F.pandas_udf("array<string>")
    def within(texts: pd.Series) -> pd.Series:
        own, named = shared.value
        automaton = _automaton(own)
        return pd.Series([[named[i] for i in sorted({i for _, i in automaton.iter(t)})] if t else [] for t in texts], dtype=object)

    @F.pandas_udf("array<string>")
    def elements(lists: pd.Series) -> pd.Series:
        own, named = shared.value
        automaton = _automaton(own)
        return pd.Series([[named[i] for i in sorted({automaton.get(t, -1) for t in list_} - {-1})] if list_ is not None else []
                          for list_ in lists], dtype=object)

    return within(text) if match == "substring" else elements(split_token_set(text))
