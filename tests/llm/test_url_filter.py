"""Tests for URL rule matching and language-model classification of unseen URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from outskirts.llm import jobs, url_filter
from outskirts.llm.url_filter import ALPHABET_SIZE, END, START, UrlRule
from outskirts.runtime import create_local_df
from tests.llm import corpora

EXAMPLES_SCHEMA = "page_id long, url string, accepted boolean"
CASES = [
    (
        "http://a.example.net/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("HTTP://EXAMPLE.NET/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("x://É.Org/fr/\nü#://b.net/", "É.org", "/fr/\nü", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("/go?to=://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def labelled_urls(seed, count):
    rng = random.Random(seed)
    topics = {
        True: "news garden library science recipes",
        False: "jackpot winbig cheapmeds bonus777 hotdeals",
    }
    for page_id in range(count):
        accepted = rng.random() < 0.7
        host, page = (
            "-".join(rng.choices(topics[accepted].split(), k=rng.randint(1, 3)))
            for _ in range(2)
        )
        yield page_id, f"https://{host}.example/{page}/{rng.randint(0, 10**6)}", accepted


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_url_model(
        create_local_df(
            spark, [*labelled_urls(1, 600), (0, "unlabelled", None)], EXAMPLES_SCHEMA
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = create_local_df(spark, [case[:1] for case in CASES], "url string")
    assert url_filter.match_rules(pages, jobs.URL_RULES).collect() == CASES


def test_classifies_unseen_urls_and_rules_override_model(spark, model):
    pages = create_local_df(spark, labelled_urls(2, 300), EXAMPLES_SCHEMA)
    for row in url_filter.classify_urls(
        pages, [UrlRule("block", "news.example")], model
    ).collect():
        assert (row.probability > 0.5) == row.accepted
        assert (row.verdict == "allow") == (row.accepted and row.host != "news.example")


def test_scores_are_length_normalized(spark, model):
    pages = create_local_df(
        spark, [("garden-" * n,) for n in (50, 20_000)], "url string"
    )
    short_url_score, long_url_score = (
        row.score for row in url_filter.classify_urls(pages, [], model).collect()
    )
    assert long_url_score == pytest.approx(short_url_score, rel=0.05)


def test_ngram_counts_are_complete_and_probabilities_sum_to_one(spark):
    rows = list(labelled_urls(3, 200))
    url_model = url_filter.fit_url_model(
        create_local_df(spark, rows, EXAMPLES_SCHEMA),
        order=3,
        min_share=0.002,
        held_out=0,
    )
    padded_urls = [
        START + url.removeprefix("https://") + END
        for _, url, accepted in rows
        if accepted
    ]
    counts = Counter(
        text[i : i + n]
        for text in padded_urls
        for n in (1, 2, 3)
        for i in range(len(text) - n + 1)
    )
    counts[""] = sum(len(text) - 1 for text in padded_urls)

    stored_counts = {
        row.substring: row.n_accepted
        for row in url_model.counts.collect()
        if row.n_accepted
    }
    assert stored_counts == counts
    broadcast_counts = {
        ngram: n for ngram, n in url_model.head.value[0].counts.items() if n
    }
    assert (
        {ngram: n for ngram, n in counts.items() if n >= 0.002 * counts[""]}.items()
        <= broadcast_counts.items()
        < counts.items()
    )
    accepted_model = url_filter.MarkovModel(stored_counts, url_model.smoothing)
    alphabet = [chr(code) for code in range(ALPHABET_SIZE + 1) if chr(code) != START]
    for context in ("", START, "ne", "/1", "??"):
        assert sum(
            accepted_model.probability(context + character) for character in alphabet
        ) == pytest.approx(1)


@pytest.mark.parametrize("min_share", [2e-5, 0.01])
def test_scores_use_full_counts_regardless_of_broadcast_threshold(spark, min_share):
    rows = list(labelled_urls(4, 200))
    counts = {True: Counter(), False: Counter()}
    for _, url, accepted in rows:
        text = START + url.removeprefix("https://") + END
        counts[accepted].update(
            text[i : i + n] for n in range(1, 6) for i in range(len(text) - n + 1)
        )
        counts[accepted][""] += len(text) - 1

    def mean_log_likelihood(url, ngram_counts):
        text = START + url.removeprefix("https://") + END
        total = 0
        for i in range(1, len(text)):
            probability = 1 / ALPHABET_SIZE
            for start in range(i, max(i - 5, -1), -1):
                probability = (ngram_counts[text[start : i + 1]] + 4 * probability) / (
                    ngram_counts[text[start:i]] + 4
                )
            total += math.log(probability)
        return total / (len(text) - 1)

    url_model = url_filter.fit_url_model(
        create_local_df(spark, rows, EXAMPLES_SCHEMA), min_share=min_share, held_out=0
    )
    pages = create_local_df(
        spark,
        [*rows, *labelled_urls(5, 50), (0, "é😀.example/qqqqqqqq", None)],
        EXAMPLES_SCHEMA,
    )
    for row in url_filter.classify_urls(pages, [], url_model).collect():
        assert row.score == pytest.approx(
            mean_log_likelihood(row.url, counts[True])
            - mean_log_likelihood(row.url, counts[False])
        )


def test_model_learns_rare_host_in_large_training_set(spark):
    rare_rows = [(n, f"https://zqfx.example/{n}", False) for n in range(12)]
    common_rows = [(n, f"https://garden{n}.example/{n}", True) for n in range(2000)]
    common_rows += [
        (n, f"https://jackpot-winbig-cheapmeds.test/hotdeals-{n}", False)
        for n in range(30_000)
    ]
    url_model = url_filter.fit_url_model(
        create_local_df(spark, common_rows + rare_rows, EXAMPLES_SCHEMA)
    )
    classified_df = url_filter.classify_urls(
        create_local_df(spark, rare_rows, EXAMPLES_SCHEMA), [], url_model
    )
    assert [row.score < 0 for row in classified_df.collect()] == [True] * 12


def test_calibration_recovers_known_logistic_curve():
    scores = np.linspace(-2, 2, 41)
    positive_weights = 1e6 / (1 + np.exp(-(3 * scores - 1)))
    coefficients = url_filter.fit_logistic_curve(
        np.tile(scores, 2),
        np.repeat([1.0, 0.0], 41),
        np.append(positive_weights, 1e6 - positive_weights),
    )
    assert coefficients == pytest.approx((3, -1), abs=0.01)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, True)] * 3, [(1, f"a{n}", False) for n in range(30)]]
)
def test_classifies_edge_case_pages_with_minimal_training_data(spark, rows):
    url_model = url_filter.fit_url_model(create_local_df(spark, rows, EXAMPLES_SCHEMA))
    pages = create_local_df(
        spark,
        [(case[0], "old", "old") for case in CASES * 2],
        "url string, score string, HOST string",
    )
    classified_df = url_filter.classify_urls(pages, [], url_model)
    assert classified_df.limit(0).collect() == []
    assert [
        (row.verdict, math.isfinite(row.score)) for row in classified_df.collect()
    ] == [("block" if len(rows) == 30 else "allow", True)] * 2 * len(CASES)


def test_job_blocks_spam_hosts_without_matching_rule(spark):
    actual = corpora.collect_by_id(
        jobs.filter_urls(spark, corpora.sample_data_dir()), "page_id"
    )
    assert len(actual) == len(corpora.read_sample_rows("pages"))
    unmatched_rows = [row for row in actual.values() if row["rule"] is None]
    assert (
        np.mean(
            [
                (row["verdict"] == "block") == ("-" in row["host"])
                for row in unmatched_rows
            ]
        )
        > 0.9
    )
