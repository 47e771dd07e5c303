"""Tests for URL filtering. All URLs are synthetic."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import queries, url_filter
from tallyhouse.llm.url_filter import MiningConfig
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset

LONG_PATH = "/" + "x/" * 50_000

LISTED_CASES = [
    (
        "https://A.Example.NET/en/x?y#z",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("x://É.org/fr/a\nb://c.net/", "É.org", "/fr/a\nb://c.net/", "org/fr/", "allow"),
    (f"http://b.net{LONG_PATH}", "b.net", LONG_PATH, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_labelled_urls_df(spark, examples):
    return spark.createDataFrame(examples, "url string, blocked boolean")


def test_longest_matching_listed_rule_takes_precedence(spark, tmp_path):
    cases_with_ids = [
        *enumerate(LISTED_CASES),
        (0, LISTED_CASES[0]),
        (None, LISTED_CASES[1]),
    ]
    pages = [{"page_id": n, "url": case[0]} for n, case in cases_with_ids]
    verdicts_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert to_multiset(verdicts_df) == Counter(
        (n, *case[1:], None) for n, case in cases_with_ids
    )


def test_empty_corpus_returns_no_verdicts(spark, empty_corpus):
    assert queries.url_verdicts(spark, empty_corpus).isEmpty()


def test_blocks_combination_of_individually_allowed_tokens(spark, tmp_path):
    sites = list(itertools.product(["cheap.org", "fine.org"], ["pills", "books"])) * 10
    pages = [
        {"page_id": n, "url": f"http://{h}/{p}/{n}.html"}
        for n, (h, p) in enumerate(sites)
    ]
    labels = [
        {"doc_id": n, "quality": int(n % 4 > 0), "toxic": 0} for n in range(len(sites))
    ]
    unseen_urls = [
        "m.CHEAP.org/new/Pills",
        "cheap.org/fr/pills",
        "cheap.org/books",
        "pills.org/cheap",
    ]
    pages += [
        {"page_id": 100 + n, "url": f"http://{url}"}
        for n, url in enumerate(unseen_urls)
    ]
    verdicts_df = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=pages, labels=labels)
    )
    assert [
        row[-2:] for row in sorted(verdicts_df.where("page_id >= 100").collect())
    ] == [
        ("block", "host:cheap path:pills"),
        ("allow", "host:cheap path:pills"),
        ("allow", None),
        ("allow", None),
    ]


def mine_and_verify_rules(spark, baskets, blocked):
    """Mine rules from sets of single-letter tokens and verify them against a brute-force search."""
    vocabulary = frozenset().union(*baskets)
    confident_rules = {}
    for size in range(1, max(map(len, baskets)) + 1):
        for pattern in map(frozenset, itertools.combinations(vocabulary, size)):
            labels = [
                label for basket, label in zip(baskets, blocked) if pattern <= basket
            ]
            if sum(labels) >= 0.05 * sum(blocked) and sum(labels) / len(labels) >= 0.7:
                confident_rules[pattern] = sum(labels), sum(labels) / len(labels)
    expected = {
        p: metrics
        for p, metrics in confident_rules.items()
        if not any(o < p for o in confident_rules)
    }

    urls = [":///" + "/".join(basket) for basket in baskets]
    examples_df = create_labelled_urls_df(spark, [*zip(urls, blocked), (urls[0], None)])
    rules_df = url_filter.mine_rules(
        examples_df, MiningConfig(min_support=0.05, min_confidence=0.7)
    )
    mined_rules = {
        frozenset(token[-1] for token in r.pattern): r[2:] for r in rules_df.collect()
    }
    assert mined_rules == expected and rules_df.count() == len(expected)
    for row in url_filter.apply_url_rules(examples_df, [], rules_df).collect():
        assert (row.verdict == "block") == any(
            rule <= set(row.path) for rule in expected
        )
    return mined_rules


def test_mined_rules_and_verdicts_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [frozenset(rng.sample("abcdefg", rng.randint(1, 5))) for _ in range(400)]
    blocked = [b >= set("ab") or b >= set("cde") or rng.random() < 0.1 for b in baskets]
    assert len(mine_and_verify_rules(spark, baskets, blocked)) > 1


def test_mines_pair_of_weak_tokens_among_higher_confidence_tokens(spark):
    tracking_tokens = "cdefghijkl"
    paths = (
        ["ab" + tracking_tokens] * 10
        + ["a" + tracking_tokens, "b" + tracking_tokens] * 10
        + ["a", "b"] * 30
    )
    baskets = list(map(frozenset, paths))
    mined_rules = mine_and_verify_rules(
        spark, baskets, [basket >= set("ab") for basket in baskets]
    )
    assert mined_rules == {frozenset("ab"): (10, 1.0)}


def test_mines_rules_across_url_lengths_and_for_cooccurring_tokens(spark):
    tracking_tokens = "ghijklmno"
    blocked_paths = ["abcd" + tracking_tokens, "abcd"] * 3 + ["ef"] * 5
    allowed_paths = (
        [prefix + tracking_tokens for prefix in ("abc", "abd", "cd")] * 5
        + [*"ef"] * 5
        + [*tracking_tokens]
    )
    baskets = list(map(frozenset, blocked_paths + allowed_paths))
    mined_rules = mine_and_verify_rules(
        spark, baskets, [True] * len(blocked_paths) + [False] * len(allowed_paths)
    )
    assert set(mined_rules) == set(map(frozenset, ["acd", "bcd", "ef"]))


def test_many_individually_weak_tokens_do_not_cause_combinatorial_explosion(spark):
    words = ["".join(letters) for letters in itertools.product("abcdef", repeat=2)]
    examples = [
        (":///" + "/".join(words), True),
        *((f":///{word}", False) for word in words),
    ]
    rules_df = url_filter.mine_rules(create_labelled_urls_df(spark, examples * 5))
    assert to_multiset(rules_df.select(F.size("pattern"), "support")) == {
        (2, 5): 36 * 35 // 2
    }


def test_repeated_long_url_does_not_cause_combinatorial_explosion(spark):
    words = ("".join(letters) for letters in itertools.product("abcdefgh", repeat=2))
    examples = [("http://x/" + "/".join(words), True)] * 20 + [
        ("http://x/", False),
        (None, True),
    ]
    rules_df = url_filter.mine_rules(
        create_labelled_urls_df(spark, examples), MiningConfig(min_confidence=0.99)
    )
    assert to_multiset(rules_df.select(F.size("pattern"), "support")) == {(1, 20): 64}

    pages_df = with_conflicting_columns(
        create_df(spark, "pages", [{"url": examples[0][0]}])
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df, queries.LISTED_URL_RULES, rules_df
    )
    assert_conflicting_columns_preserved(verdicts_df, "host", "path", "rule", "verdict")
    assert verdicts_df.first().verdict == "block"
