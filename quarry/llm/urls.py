"""URL filtering by a rule list, and by association rules learned from labelled URLs.

A URL is taken apart into tokens: its top-level domain, domain, host, path segments, file ending
and query keys. FP-growth finds the token combinations that are frequent among labelled URLs, and
those that come with a 'block' label often enough become rules. Tokens that never occur without each
other count as one, or their combinations would double with every such token. To match a URL, its tokens look up
an inverted index that holds every rule once, under its rarest token.
"""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCK = "label:block"

#: (verdict, host and path prefix) of the sites that are decided by hand.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/")]


def url_host(url: Column) -> Column:
    """What stands between `://` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def match_site_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits (else null) and its verdict.

    A rule fits its host and all subdomains of it if the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):  # longer ones override
        site, slash, rest = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL; null and texts without `://` have none."""
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    keys = F.transform(F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda s: s != ""),
                       lambda s: F.concat(F.lit("key:"), F.substring_index(s, "=", 1)))
    tokens = F.concat(
        F.array(F.concat(F.lit("top:"), F.element_at(labels, -1)),
                F.concat(F.lit("domain:"), F.substring_index(host, ".", -2)), F.concat(F.lit("host:"), host)),
        F.transform(labels, lambda s: F.concat(F.lit("name:"), s)),
        F.transform(segments, lambda s, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), s)),
        F.array(F.concat(F.lit("ending:"), F.regexp_extract(path, r"\.(\w+)$", 1))), keys)
    return F.when(host != "", F.array_distinct(tokens)).otherwise(F.array().cast("array<string>"))


@dataclass
class BlockRules:
    """Token combinations that block, with their confidence. `stands_for` has the token that stands in
    the rules for each one that always came with it."""

    rules: list[tuple[frozenset[str], float]]
    stands_for: dict[str, str]


def _merged_tokens(baskets: DataFrame, least: float) -> dict[str, str]:
    """For every token of at least `least` URLs the first one that occurs in exactly the same URLs.

    Two 64-bit sums over the URLs' numbers tell sets of URLs apart. A URL has few tokens, so their
    number is bounded by `least`.
    """
    url = F.monotonically_increasing_id().alias("url")
    found = (baskets.select("items", url).select(F.explode("items").alias("token"), "url").filter(F.col("token") != BLOCK)
             .groupBy("token").agg(F.count(F.lit(1)).alias("urls"), F.bit_xor(F.xxhash64("url")).alias("one"),
                                   F.bit_xor(F.xxhash64("url", F.lit(1))).alias("other"))
             .filter(F.col("urls") >= least).groupBy("urls", "one", "other").agg(F.collect_list("token").alias("tokens")).collect())
    return {token: min(row["tokens"]) for row in found for token in row["tokens"]}


def mine_block_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8,
                     min_rows: int = 20) -> BlockRules:
    """Token combinations whose URLs are blocked with at least `min_confidence`.

    A combination counts from a share of `min_support` and from `min_rows` URLs on.
    `labelled` holds url and blocked (boolean); rows with a null in either are passed over. A rule
    is dropped if some of its tokens alone block as surely. All others remain, the surest first;
    `min_support` bounds how many there are to send to every task.
    """
    tokens = F.concat(url_tokens(F.col("url")), F.when(F.col("blocked"), F.array(F.lit(BLOCK))).otherwise(
        F.array().cast("array<string>")))
    baskets = labelled.filter("url is not null and blocked is not null").select(tokens.alias("items"))
    rows = baskets.count()
    if rows < min_rows:
        return BlockRules([], {})
    support = max(min_support, min_rows / rows)
    stands_for = _merged_tokens(baskets, support * rows * (1 - 1e-9))
    counted = F.array(*[F.lit(t) for t in sorted({*stands_for.values(), BLOCK})])
    model = (FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence)
             .fit(baskets.select(F.array_intersect("items", counted).alias("items"))))
    found = written(model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCK)))
                    .select(F.sort_array("antecedent").alias("items"), "confidence", "support"), "block-rules")
    # most redundant rules go here, by their subsets that lack one token; the rest go below
    shorter = found.select("items", "confidence", F.explode("items").alias("token")).select(
        "items", "confidence", F.array_remove("items", F.col("token")).alias("part"))
    known = found.select(F.col("items").alias("part"), F.col("confidence").alias("part_confidence"))
    redundant = shorter.join(known, "part").filter("part_confidence >= confidence").select("items")
    left = (found.join(redundant, "items", "left_anti")
            .orderBy(F.desc("confidence"), F.size("items"), F.desc("support"), "items").collect())
    rules: list[tuple[frozenset[str], float]] = []
    for row in left:  # surest first, and short before long
        items = frozenset(row["items"])
        if not any(known <= items for known, _ in rules):
            rules.append((items, row["confidence"]))
    return BlockRules(rules, stands_for)


def inverted_index(rules: list[tuple[frozenset[str], float]]) -> dict[str, list[tuple[frozenset[str], float]]]:
    """Every rule under the one of its tokens that the fewest rules have."""
    uses: dict[str, int] = defaultdict(int)
    for items, _ in rules:
        for item in items:
            uses[item] += 1
    index = defaultdict(list)
    for items, confidence in rules:
        index[min(items, key=lambda i: (uses[i], i))].append((items, confidence))
    return dict(index)


def filter_urls(pages: DataFrame, site_rules: list[tuple[str, str]] = SITE_RULES,
                learned: BlockRules | None = None) -> DataFrame:
    """Judge every (page_id, url): page_id, host, path, rule, verdict and block_confidence.

    The site rules decide first. For the other URLs the learned rules do: 'block' if any matches,
    else 'allow'. Without `learned`, they are mined from the URLs of `pages` that the site rules
    decide, so that blocks carry over to similar places. A null url is allowed. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    url = F.col("url").cast("string")
    rule, decided = match_site_rules(F.col("host"), F.col("path"), site_rules)
    rows = pages.select("page_id", url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path")).select(
        "*", rule.alias("rule"), decided.alias("decided"))
    if learned is None:
        learned = mine_block_rules(rows.select("url", (F.col("decided") == "block").alias("blocked")))
    shared = spark.sparkContext.broadcast((inverted_index(learned.rules), learned.stands_for))

    @F.pandas_udf("double")
    def block_confidence(tokens: pd.Series) -> pd.Series:
        found = []
        index, stands_for = shared.value
        for row in tokens:
            have = {stands_for.get(t, t) for t in row}
            found.append(max((c for t in have for items, c in index.get(t, ()) if items <= have), default=0.0))
        return pd.Series(found, dtype="float64")

    judged = rows.withColumn("block_confidence", block_confidence(url_tokens(F.col("url"))))
    learned_verdict = F.when(F.col("block_confidence") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", learned_verdict).alias("verdict"),
                         "block_confidence")


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, folder, "pages"))
