import math
import random
from collections import Counter, defaultdict

import pytest

from propmart.llm.queries import URL_RULES
from propmart.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from propmart.llm.url_model import ModelSettings, predict_rejection_probabilities
from tests.support import create_df

# Each URL with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/A?x#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
    ("x://com/de/?to=http://a.org/", "com", "/de/", "com/de/", BLOCK),
    (
        "://É.com/fr/\n😀" + "x" * 20_000,
        "É.com",
        "/fr/\n😀" + "x" * 20_000,
        "com/fr/",
        ALLOW,
    ),
    ("http://a.org", "a.org", "", None, None),
    ("http://a.org?/es/", "a.org", "", None, None),
    ("http://a.org:80/", "a.org:80", "/", None, None),
    ("file:///org/", "", "/org/", None, None),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_parses_urls_and_matches_rules_with_duplicates_and_colliding_columns(strained):
    rows = [(row_id, case[0], "old", "mine") for row_id, case in enumerate(CASES)] * 2
    pages_df = create_df(
        strained, "id BIGINT, url STRING, Host STRING, row STRING", rows
    )
    classified = classify_urls(
        pages_df, create_rule_table(strained, URL_RULES)
    ).collect()
    assert len(classified) == len(rows)
    for page in classified:
        url, host, path, rule, verdict = CASES[page.id]
        assert (page.url, page.host, page.path, page.rule) == (url, host, path, rule)
        assert (
            page.verdict in ([verdict] if verdict else [ALLOW, BLOCK])
            and page.row == "mine"
        )


def test_model_generalizes_to_hosts_without_matching_rule(spark):
    # Synthetic hosts: the rules cover two TLDs, and the same site categories appear under a third.
    rng = random.Random(3)
    topics = {
        BLOCK: ["casino", "bets", "pills", "win"],
        ALLOW: ["library", "museum", "news"],
    }
    rows = [
        (
            f"https://{'-'.join(rng.choices(words, k=2))}.{tld}/{rng.randrange(10**5)}",
            label,
        )
        for label, words in topics.items()
        for tld in ("aa" if label == BLOCK else "bb", "cc")
        for _ in range(300)
    ]
    rules_df = create_rule_table(
        spark, [(BLOCK, "aa/"), (ALLOW, "bb/"), (ALLOW, "aa/")]
    )
    classified = classify_urls(
        create_df(spark, "url STRING, truth STRING", rows), rules_df
    ).collect()
    assert all(page.verdict == page.truth for page in classified if page.rule)
    unmatched = [page for page in classified if page.rule is None]
    assert (
        sum(page.verdict == page.truth for page in unmatched)
        >= 0.98 * len(unmatched)
        > 500
    )


def test_scores_match_reference_witten_bell_models(spark):
    examples = [
        ("abab", True),
        ("abba", True),
        ("bbc", False),
        ("cab", False),
        ("zab", None),
    ]
    ngram_counts = {True: defaultdict(Counter), False: defaultdict(Counter)}

    def extract_ngrams(address):
        padded = f"\x02\x02{address}\x03"
        positions = range(2, len(padded))
        return [([padded[i - n : i] for n in range(3)], padded[i]) for i in positions]

    for address, rejected in examples[:4]:
        for contexts, character in extract_ngrams(address):
            for context in contexts:
                ngram_counts[rejected][context][character] += 1

    def log_probability(model, contexts, character):
        p = 1 / 256
        for char_counts in filter(None, map(model.get, contexts)):
            p = (char_counts[character] + len(char_counts) * p) / (
                char_counts.total() + len(char_counts)
            )
        return math.log(p)

    rows = [(row_id, *example) for row_id, example in enumerate(examples)]
    addresses_df = create_df(spark, "id BIGINT, address STRING, rejected BOOLEAN", rows)
    predictions = predict_rejection_probabilities(
        addresses_df, ModelSettings(order=3, holdout_percent=0)
    ).collect()
    assert len(predictions) == len(examples)
    for row_id, score, probability in predictions:
        log_ratios = [
            log_probability(ngram_counts[True], *ngram)
            - log_probability(ngram_counts[False], *ngram)
            for ngram in extract_ngrams(examples[row_id][0])
        ]
        assert (
            score == pytest.approx(sum(log_ratios) / len(log_ratios))
            and probability is None
        )


@pytest.mark.parametrize("max_sequences", [0, 60])
def test_results_are_independent_of_broadcast_limit(strained, max_sequences):
    # Synthetic addresses: a few frequent hosts, and paths with many n-grams that occur only once.
    rng = random.Random(5)
    hosts = [("bets.aa", True), ("news.aa", False), ("bets.cc", None)] * 40
    rows = [
        (row_id, f"{host}/{''.join(rng.choices('abcdé😀012', k=6))}", rejected)
        for row_id, (host, rejected) in enumerate(hosts)
    ]
    addresses_df = create_df(
        strained, "id BIGINT, address STRING, rejected BOOLEAN", rows
    )
    bounded, unbounded = (
        sorted(
            predict_rejection_probabilities(
                addresses_df, ModelSettings(max_sequences=limit)
            ).collect()
        )
        for limit in (max_sequences, 1_000_000)
    )
    assert len(bounded) == len(unbounded) == len(rows)
    for actual, expected in zip(bounded, unbounded):
        assert actual.probability is not None
        assert tuple(actual) == pytest.approx(tuple(expected), abs=1e-9)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            create_df(spark, "url STRING", []), create_rule_table(spark, [])
        ).collect()
        == []
    )
