"""Test URL rules against handwritten cases and the Markov models against a recursive reference."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from registry_lake.llm import queries
from registry_lake.llm.frames import join_hot_keys
from registry_lake.llm.markov_ratio import ALPHABET_SIZE, compute_log_ratios
from registry_lake.llm.url_filter import fit_sigmoid, classify_urls
from registry_lake.llm.url_rules import ALLOW, BLOCK, Rule
from registry_lake.sources.literals import create_literal_df
from tests.llm.corpus import read_rows, write_table

MATCHED_URLS = {
    "https://WWW.Example.ORG/es/a?x=/en/1": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "x://com/de/://a.org/": ("com", "/de/://a.org/", "com/de/", "block"),
    "http://É.com/fr/\n"
    + "é" * 20_000: ("É.com", "/fr/\n" + "é" * 20_000, "com/fr/", "allow"),
}
UNMATCHED_URLS = {
    "http://example.org?q=/es/": ("example.org", ""),
    "http://a.org:80/": ("a.org:80", "/"),
    "http://telecom/de/": ("telecom", "/de/"),
    "example.org/es/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def test_classifies_pages_by_rule_with_model_fallback(spark, folder, tmp_path):
    urls = [
        *MATCHED_URLS,
        *UNMATCHED_URLS,
        *(row["url"] for row in read_rows(folder("sf0.01"), "pages")),
    ]
    result = queries.classify_pages(
        spark, write_table(tmp_path, "pages", list(enumerate(urls)))
    )
    rows = sorted(result.collect())
    assert [row.page_id for row in rows] == list(range(len(urls)))
    actual = dict(zip(urls, rows))
    assert {url: actual[url][1:5] for url in MATCHED_URLS} == MATCHED_URLS
    assert {
        url: actual[url][1:3] for url in UNMATCHED_URLS if actual[url].rule is None
    } == UNMATCHED_URLS
    assert all(
        (x.verdict == BLOCK) == (x.block_probability > 0.5)
        for x in rows
        if x.rule is None
    )
    agrees_with_rule = [
        (x.verdict == BLOCK) == (x.block_probability > 0.5) for x in rows if x.rule
    ]
    assert sum(agrees_with_rule) > 0.9 * len(agrees_with_rule)


def test_ratios_follow_witten_bell_smoothing(spark):
    order = 2
    labelled = {
        "abab": True,
        "abc": True,
        "bé": True,
        "cab": False,
        "ccc": False,
        "": None,
        "abxü": None,
    }

    def extract_ngrams(string):
        padded = "^" * order + re.sub("[^ -~]", "?", string) + "$"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for string, label in labelled.items():
        for context, character in extract_ngrams(string):
            for skip in range(order + 1):
                transition_counts[label, context[skip:]][character] += 1

    def probability(label, context, character):
        lower_order_prob = (
            probability(label, context[1:], character) if context else 1 / ALPHABET_SIZE
        )
        counts = transition_counts[label, context]
        return (
            (counts[character] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    def mean_log_ratio(string):
        log_ratios = [
            math.log(probability(True, *ngram) / probability(False, *ngram))
            for ngram in extract_ngrams(string)
        ]
        return sum(log_ratios) / len(log_ratios)

    rows = [(string, string, label) for string, label in labelled.items()]
    actual = compute_log_ratios(
        create_literal_df(spark, rows, "key string, string string, label boolean"),
        order,
    )
    assert dict(actual.collect()) == pytest.approx(
        {string: mean_log_ratio(string) for string in labelled}
    )


def test_unmatched_urls_are_classified_by_similarity(spark):
    # Synthetic URLs.
    urls = [f"http://casino-bonus{n}.bad.test/win" for n in range(40)]
    urls += [f"http://library{n}.good.test/papers" for n in range(40)]
    unmatched_urls = ["http://casino-bonus.test/win"] * 300 + [
        "http://library.test/papers"
    ]
    pages = create_literal_df(
        spark,
        [(url, 1, 2, 3) for url in urls + unmatched_urls],
        "url string, host int, key int, row int",
    )
    classified_df = classify_urls(
        pages, [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")]
    )
    assert classified_df.columns[:7] == [
        "url",
        "key",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    actual = Counter(
        (row.host, row.verdict)
        for row in classified_df.filter("rule IS NULL").collect()
    )
    assert actual == {("casino-bonus.test", BLOCK): 300, ("library.test", ALLOW): 1}


def test_only_rules_block_when_training_data_has_one_class(spark):
    pages = create_literal_df(
        spark, [("x://a.bad.test/",), ("x://a.bad.tests/",)], "url string"
    )
    classified_df = classify_urls(
        pages, [Rule(ALLOW, "bad.test"), Rule(BLOCK, "bad.test")], order=1
    )
    assert [row.verdict for row in classified_df.orderBy("url").collect()] == [
        BLOCK,
        ALLOW,
    ]


def test_platt_scaling_recovers_a_sigmoid():
    probabilities = {
        score / 4: 1 / (1 + math.exp(-(3 * score / 4 - 1))) for score in range(-8, 9)
    }
    bins = [
        (x, y, round(1e6 * (p if y else 1 - p)))
        for x, p in probabilities.items()
        for y in (True, False)
    ]
    assert fit_sigmoid(bins) == pytest.approx((3, -1), abs=1e-3)
    assert fit_sigmoid([(1.0, True, 5)]) == fit_sigmoid([]) == (1.0, 0.0)
    assert 0 < fit_sigmoid([(1.0, True, 10**9), (-1.0, False, 10**9)])[0] < 30
    assert all(
        map(math.isfinite, fit_sigmoid([(0.5, True, 10**12), (0.5, False, 10**12)]))
    )


def test_hot_and_cold_keys_are_each_joined_once(spark):
    df = spark.range(90).select("id", F.greatest("id", F.lit(40)).alias("key"))
    lookup = df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("first")
    )
    joined = join_hot_keys(df, lookup, "key", hot_keys=4).select("id", "first")
    assert sorted(joined.collect()) == [(n, 0 if n <= 40 else n) for n in range(90)]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.classify_pages(spark, empty_dir).collect() == []
