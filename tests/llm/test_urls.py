"""Tests for URL rules, Markov log-likelihood ratios and classification of unseen URLs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from larder.llm import jobs, markov, urls
from tests.llm.support import (
    get_physical_plan,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

PAGES_SCHEMA = "page_id long, url string"

# Synthetic URLs mapped to their expected (host, path, rule).
EXPECTED_RULE_MATCHES = {
    "http://A.Example.NET/en/X?y=/z#w": ("a.example.net", "/en/X", "example.net/en/"),
    "https://example.net/en": ("example.net", "/en", "net/"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?x=/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "x://É.org/fr/a://b\n#c": ("É.org", "/fr/a://b\n", "org/fr/"),
    "http://example.com/DE/": ("example.com", "/DE/", None),
    "example.com/de/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def log_likelihood(
    string: str, examples: list[tuple], label: bool, order: int
) -> float:
    def iter_transitions(text: str):
        padded = markov.BEFORE * order + text + markov.AFTER
        for pos in range(order, len(padded)):
            yield [padded[pos - size : pos] for size in range(order + 1)], padded[pos]

    transition_counts = defaultdict(Counter)
    context_counts = Counter()
    for text, rejected in examples:
        for contexts, character in iter_transitions(text):
            context_counts.update(contexts)
            for context in contexts if rejected == label else ():
                transition_counts[context][character] += 1
    total = 0.0
    for contexts, character in iter_transitions(string):
        probability = 1 / markov.ALPHABET_SIZE
        for counts in (
            transition_counts[x]
            for x in contexts
            if context_counts[x] >= 2 and transition_counts[x]
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total


def test_longest_matching_rule_takes_precedence(spark):
    result_df = urls.apply_rules(
        with_conflicting_columns(
            frame(spark, PAGES_SCHEMA, enumerate(EXPECTED_RULE_MATCHES))
        ),
        jobs.URL_RULES,
    )
    assert {
        row.url: (row.host, row.path, row.rule) for row in result_df.collect()
    } == EXPECTED_RULE_MATCHES
    verdicts = {
        "example.net/en/": "allow",
        "net/": "block",
        "org/fr/": "allow",
        None: None,
    }
    assert set(to_multiset(result_df["rule", "verdict"])) == set(verdicts.items())


def test_scores_match_reference_smoothed_markov_model(spark):
    rng = random.Random(1)
    examples = [
        (make_random_text(rng, 2, "abc" if n % 2 else "bcd/"), n % 2 == 1)
        for n in range(40)
    ]
    strings = [
        "",
        "zzz",
        examples[0][0],
        *(make_random_text(rng, 3, "abcd/") for _ in range(9)),
    ]
    models = markov.train(
        frame(spark, "string string, rejected boolean", examples), 3, 2
    )
    scores = dict(models.score(frame(spark, "string string", zip(strings))).collect())
    for string in strings:
        rejected, accepted = (
            log_likelihood(string, examples, label, 3) for label in (True, False)
        )
        assert scores[string] == pytest.approx(
            (rejected - accepted) / (len(string) + 1), abs=1e-5
        )


def test_line_breaks_and_unicode_characters_count_as_single_symbols(spark):
    examples = [
        ("жук\n𠮷a", True),
        ("𠮷𠮷ж\u2028", True),
        ("猫a\r🍵", False),
        ("🍵猫к", False),
    ]
    strings = ["𠮷", "ж🍵\n猫", *(text for text, _ in examples)]
    models = markov.train(
        frame(spark, "string string, rejected boolean", examples), 3, 2
    )
    scores = dict(models.score(frame(spark, "string string", zip(strings))).collect())
    for string in strings:
        rejected, accepted = (
            log_likelihood(string, examples, label, 3) for label in (True, False)
        )
        assert scores[string] == pytest.approx(
            (rejected - accepted) / (len(string) + 1), abs=1e-5
        )


# Synthetic sites that differ only in non-ASCII letters or in digits.
@pytest.mark.parametrize(
    ("bad", "good"),
    [
        ("жук.test", "кот.test"),
        ("192.0.2.77", "192.0.2.15"),
        ("a.test/18", "a.test/42"),
    ],
    ids=["letters", "host digits", "path digits"],
)
def test_distinguishes_urls_by_non_ascii_letters_or_digits(spark, bad, good):
    sites = {bad: "block", good: "allow"}
    paths = [first + second for first in "abcd" for second in "efgh"]
    train_rows = [
        (f"http://{site}/{path}", sites[site]) for site in sites for path in paths
    ]
    model = urls.fit(frame(spark, "url string, verdict string", train_rows))
    pages = frame(spark, PAGES_SCHEMA, enumerate(f"http://{site}/ha" for site in sites))
    classified_df = urls.classify_urls(pages, [], model)
    assert dict(classified_df["page_id", "verdict"].collect()) == {
        0: "block",
        1: "allow",
    }


def test_model_classifies_unseen_hosts_and_rules_take_precedence(spark):
    rng = random.Random(2)

    def make_url(blocked: bool) -> str:
        return f"http://{make_random_text(rng, 3, 'xzqk7ao' if blocked else 'aeolnrt').replace(' ', '/')}"

    train_rows = [
        (make_url(n % 4 == 0), "allow" if n % 4 else "block") for n in range(400)
    ]
    model = urls.fit(
        frame(spark, "url string, verdict string", [*train_rows, (None, None)])
    )
    assert model.slope > 1
    pages = [(n, make_url(n % 2 == 0)) for n in range(100)]
    edge_cases = [
        (100, "http://xzq7/kxq"),
        (None, None),
        (101, "http://" + "xzq7" * 20_000),
    ] * 2
    pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, pages + edge_cases))
    classified_df = urls.classify_urls(
        pages_df, [urls.UrlRule(urls.ALLOW, "xzq7")], model
    )
    rows_by_id = {row.page_id: row for row in classified_df.collect()}
    assert classified_df.count() == 106 and "Python" not in get_physical_plan(
        classified_df
    )
    assert (
        sum((rows_by_id[n].verdict == "block") == (n % 2 == 0) for n in range(100))
        >= 97
    )
    assert (
        sum(abs(rows_by_id[n].block_probability - (n % 2 == 0)) for n in range(100)) < 5
    )
    assert (
        rows_by_id[100].verdict == "allow" and rows_by_id[100].block_probability > 0.5
    )
    assert rows_by_id[101].verdict == "block"


def test_model_fitted_without_examples_allows_all_urls(spark):
    empty_df = frame(spark, PAGES_SCHEMA, [])
    empty_model = urls.fit(urls.apply_rules(empty_df, jobs.URL_RULES))
    assert (
        urls.classify_urls(
            frame(spark, PAGES_SCHEMA, [(1, "http://a/")]), [], empty_model
        )
        .first()
        .verdict
        == "allow"
    )
    assert urls.classify_urls(empty_df, [], empty_model).isEmpty()


def test_all_sample_pages_are_classified_and_model_agrees_with_rules(
    spark, larger_tables
):
    rows = jobs.url_verdicts(spark, larger_tables).collect()
    pages = read_sample_rows(larger_tables, "pages")
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in pages
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in rows
        if row.rule
    ]
    assert sum(agreements) >= 0.9 * len(agreements)
