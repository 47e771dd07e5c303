"""URL filtering with a curated allow/block list and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked examples. Those that also meet
the minimum confidence over all examples become rules. An inverted index keys each rule by its
rarest token, so a URL is only compared with the few rules that it is likely to match.

A long URL has exponentially many itemsets, so the search prunes those that cannot be a minimal
rule. Tokens that are already a rule are not extended, and tokens that always co-occur are
collapsed into one item. URLs that are still long are mined level-wise, because FP-growth cannot
stop extending a pattern once it is a rule. These optimisations do not change the resulting rules.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.llm.columns import unnest_columns, nest_columns, null_to_empty
from tallyhouse.operators.joins import skew_join_condition
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Examples with more items than this are mined level-wise. This affects only performance.
_LEVELWISE_THRESHOLD = 10


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset must meet to become a rule.

    Attributes:
        min_support: the minimum fraction of blocked examples that contain the itemset.
        min_examples: the minimum absolute number of blocked examples that contain the itemset.
        min_confidence: the minimum fraction of matching examples that are blocked.
    """

    min_support: float = 0.01
    min_examples: int = 5
    min_confidence: float = 0.6


def url_part(url: Column | str, part: str) -> Column:
    """Extract the ``host`` (ASCII-lowercased), ``path`` or ``query``; empty without a ``://``."""
    extracted = regexp_extract(
        null_to_empty(url), _URL_PATTERN, _URL_PARTS.index(part) + 1
    )
    if part == "host":
        return translate(extracted, string.ascii_uppercase, string.ascii_lowercase)
    return extracted


def url_tokens(url: Column | str) -> Column:
    """Return a URL's sorted, distinct alphabetic tokens, prefixed by part, e.g. ``host:shop``."""

    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(lower(url_part(url, part)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return sort_array(array_distinct(concat(*map(tokenize_part, _URL_PARTS))))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``pattern`` is a subset of its ``tokens``."""
    probes = baskets.withColumn("index_token", explode("tokens"))
    return probes.join(rules, "index_token").where(
        size(array_except("pattern", "tokens")) == 0
    )


def _support_aggregates() -> tuple[Column, Column]:
    return F.sum("seen").alias("seen"), F.sum("support").alias("support")


def _sorted_tokens() -> Column:
    return sort_array(collect_list("token"))


def _token_occurrences(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    return examples.select("example", explode("tokens").alias("token")).join(
        tokens, "token"
    )


def _singleton_patterns(tokens: DataFrame) -> DataFrame:
    """Convert each token to a single-item pattern with its counts."""
    pattern = array("token").alias("pattern")
    return tokens.select(pattern, col("token").alias("index_token"), "seen", "support")


def _collapse_equivalent_tokens(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Keep one ``token`` per group (``twins``) of tokens found in exactly the same examples."""
    grouped = _token_occurrences(examples, tokens).groupBy("example", "seen", "support")
    counts = (
        grouped.agg(_sorted_tokens().alias("alike"))
        .groupBy("alike", "seen", "support")
        .count()
    )
    return (
        counts.withColumn("token", explode("alike"))
        .withColumn("twin", explode("alike"))
        .groupBy("token", "twin", "seen", "support")
        .agg(F.sum("count").alias("together"))
        .where(col("together") == col("seen"))
        .groupBy("token", "seen", "support")
        .agg(sort_array(collect_list("twin")).alias("twins"))
        .where(col("token") == col("twins")[0])
    )


def _expand_equivalent_tokens(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand rules over collapsed ``items`` into every combination of their equivalent tokens."""
    rule_tokens = rules.withColumn("token", explode("pattern"))
    expanded = (
        rule_tokens.join(items.select("token", "twins"), "token")
        .groupBy("pattern", "seen", "support")
        .agg(collect_list("twins").alias("choices"))
    )
    max_length = rules.agg(F.max(size("pattern"))).first()[0] or 1
    token_columns = [f"token_{index}" for index in range(max_length)]
    for index, name in enumerate(token_columns):
        expanded = expanded.withColumn(name, explode_outer(get("choices", index)))
    pattern = sort_array(array_compact(array(*token_columns)))
    return expanded.select(pattern.alias("pattern"), "seen", "support")


def _mine_frequent_patterns(blocked: DataFrame, min_count: int) -> DataFrame:
    """Find the itemsets of ``tokens`` that occur in at least ``min_count`` blocked examples."""
    miner = FPGrowth(
        itemsCol="tokens",
        minSupport=(min_count - 0.5) / max(blocked.count(), min_count),
    )
    return miner.fit(blocked).freqItemsets.select(sort_array("items").alias("pattern"))


def _with_index_token(patterns: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``index_token``: the token in the pattern that occurs in the fewest examples."""
    ranked = tokens.select("token", struct("seen", "token").alias("rank"))
    pattern_tokens = patterns.withColumn("token", explode("pattern")).join(
        ranked, "token"
    )
    rarest_token = F.min("rank")["token"]
    return pattern_tokens.groupBy(*patterns.columns).agg(
        rarest_token.alias("index_token")
    )


def _with_support_counts(
    patterns: DataFrame, items: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Add ``index_token`` and the ``seen`` and ``support`` counts over all ``baskets``."""
    candidates = materialize(_with_index_token(patterns, items), "url-candidates")
    return (
        _match_rules(baskets, candidates)
        .groupBy(*candidates.columns)
        .agg(*_support_aggregates())
    )


def _mine_rules_levelwise(
    blocked: DataFrame,
    items: DataFrame,
    baskets: DataFrame,
    min_count: int,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the minimal rules that match any ``blocked`` example, one pattern length at a time.

    No proper subset of a minimal rule is a rule, and each item excludes an allowed example that
    the others match; otherwise confidence would be at least as high without it. Both properties
    hold for its subsets too, so a k-itemset is counted only if all of its (k-1)-subsets are still
    in the frontier.
    """
    if blocked.isEmpty():
        return
    blocked_baskets = materialize(blocked.select("tokens").distinct(), "url-baskets")
    allowed_count = col("seen") - col("support")
    frontier = _singleton_patterns(items)
    while not frontier.isEmpty():
        next_token = explode(array_except("tokens", "pattern")).alias("token")
        candidates = (
            _match_rules(blocked_baskets, frontier)
            .select("pattern", allowed_count.alias("allowed"), next_token)
            .distinct()
            .groupBy(sort_array(array_append("pattern", col("token"))).alias("pattern"))
            .agg(count("*").alias("parts"), F.min("allowed").alias("allowed_before"))
            .where(col("parts") == size("pattern"))
        )
        is_viable = (col("support") >= min_count) & (
            allowed_count < col("allowed_before")
        )
        counted = (
            _with_support_counts(candidates, items, baskets)
            .where(is_viable)
            .select(*frontier.columns)
        )
        counted = materialize(counted, "url-patterns")
        yield counted.where(is_confident)
        frontier = counted.where(~is_confident)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are strict supersets of another rule, since they never change a verdict."""
    pairs = _match_rules(rules.select(col("pattern").alias("tokens")), rules)
    redundant = (
        pairs.where(size("pattern") < size("tokens")).select("tokens").distinct()
    )
    return rules.join(redundant.toDF("pattern"), "pattern", "left_anti")


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine blocking rules from all ``examples``, which have a ``url`` and a boolean ``blocked``.

    Returns ``pattern``, ``index_token``, ``support`` (the number of matching blocked examples) and
    ``confidence``. Rows with a null label are ignored, and duplicate rows are counted separately.
    Empty input produces no rules.
    """
    labelled = examples.where(col("blocked").isNotNull()).select(
        monotonically_increasing_id().alias("example"),
        url_tokens("url").alias("tokens"),
        "blocked",
    )
    labelled = materialize(labelled, "url-examples")
    blocked = labelled.where("blocked")
    min_count = max(
        config.min_examples, math.ceil(config.min_support * blocked.count()), 1
    )
    baskets = labelled.groupBy("tokens").agg(
        count("*").alias("seen"), count_if("blocked").alias("support")
    )
    tokens = (
        baskets.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(*_support_aggregates())
    )
    tokens = materialize(tokens.where(col("support") >= min_count), "url-tokens")
    confidence = col("support") / col("seen")
    is_confident = confidence >= config.min_confidence
    items = materialize(
        _collapse_equivalent_tokens(labelled, tokens.where(~is_confident)), "url-items"
    )
    item_baskets = (
        _token_occurrences(blocked, items)
        .groupBy("example")
        .agg(_sorted_tokens().alias("tokens"))
    )
    item_baskets = materialize(item_baskets, "url-baskets")

    # A rule either matches a long example or gets all of its support from the short ones.
    is_long = size("tokens") > _LEVELWISE_THRESHOLD
    patterns = _mine_frequent_patterns(item_baskets.where(~is_long), min_count)
    candidates = _with_support_counts(patterns, items, baskets).where(is_confident)
    for level_rules in _mine_rules_levelwise(
        item_baskets.where(is_long), items, baskets, min_count, is_confident
    ):
        candidates = candidates.unionByName(level_rules)
    minimal_rules = materialize(
        _prune_redundant_rules(materialize(candidates.distinct(), "url-rules")),
        "url-rules",
    )
    rules = _singleton_patterns(tokens.where(is_confident)).unionByName(
        _with_index_token(_expand_equivalent_tokens(minimal_rules, items), tokens)
    )
    return materialize(
        rules.withColumn("confidence", confidence).drop("seen"), "url-rules"
    )


def _longest_listed_match(
    rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(rule.fits(host, path), make_struct(rule=rule.name, verdict=rule.verdict))
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def apply_url_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each row's ``url``.

    The longest matching listed rule takes precedence, with ties going to block rules. If none
    matches, a URL is blocked when a mined rule matches; ``mined_rule`` holds the match with the
    highest confidence. A null URL, or one without ``://``, has an empty host and path and is
    allowed. Duplicate rows are preserved.
    """
    nested = nest_columns(
        pages,
        host=url_part("url", "host"),
        path=url_part("url", "path"),
        tokens=url_tokens("url"),
    )
    best_rule = array_join(F.max(struct("confidence", "pattern"))["pattern"], " ")
    matches = (
        _match_rules(nested.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(best_rule)
    )
    matches = materialize(matches.toDF("matched", "mined_rule"), "url-hits")
    listed_match = _longest_listed_match(listed_rules, col("host"), col("path"))
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    classified = nested.join(
        matches, skew_join_condition("tokens", "matched"), "left"
    ).withColumns(
        {
            "rule": listed_match["rule"],
            "verdict": coalesce(listed_match["verdict"], mined_verdict),
        }
    )
    return unnest_columns(classified, "host", "path", "rule", "verdict", "mined_rule")
