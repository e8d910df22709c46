"""Tests for b-bit MinHash, connected components, and grouping against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import jobs, near_duplicates
from larder.llm.components import components
from larder.llm.minhash import MinHash
from larder.storage.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    reference_near_duplicates,
    make_random_text,
    read_sample_texts,
    reference_connected_components,
)
from tests.support import to_multiset, frame


def make_numbered_words(prefix: object, numbers: range) -> str:
    return " ".join(f"{prefix}w{number}" for number in numbers)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_estimates_are_unbiased_and_pairs_at_threshold_become_candidates(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    left, right = (
        minhash.minima(
            *minhash.shingle_sets(
                pa.array([make_numbered_words(i, word_range) for i in range(500)])
            )
        )
        for word_range in (range(0, 45), range(5, 50))
    )
    estimates = minhash.estimate(minhash.signatures(left), minhash.signatures(right))
    unrelated_estimates = minhash.estimate(
        minhash.signatures(left), minhash.signatures(right[::-1])
    )
    assert minhash.signatures(left)[0].nbytes == 32 * bits
    assert abs(estimates.mean() - 0.8) < 0.01 and abs(unrelated_estimates.mean()) < 0.01
    assert estimates.min() >= minhash.min_estimate() > unrelated_estimates.max()
    shared_bands = minhash.band_hashes(left) == minhash.band_hashes(right)
    assert shared_bands.any(axis=1).all() and np.isclose(
        shared_bands.mean(), 0.8**6, atol=0.02
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_finds_connected_components_of_path_star_and_pair_graphs(spark, links_per_task):
    edges = [(n, n + 1) for n in range(100)] + [(n, 999) for n in range(200, 300)]
    edges += [(-n, -n - 1000) for n in range(1, 30)] + [(5, 6), (7, 7)]
    with Scratch(spark, "test") as scratch:
        components_df = components(
            frame(spark, "left long, right long", edges), scratch, links_per_task
        )
        assert to_multiset(components_df) == to_multiset(
            reference_connected_components(sum(edges, ()), edges).items()
        )


def test_similarity_threshold_is_exact_and_grouping_is_transitive(spark):
    long_text = make_random_text(random.Random(1), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "äöü ß İ 漢字 🙂",
        "a,\tb",
        "A, B",
        long_text,
        f"{long_text} more",
    ]
    texts += [make_numbered_words("at", range(size)) for size in (81, 101)]
    texts += [make_numbered_words("below", range(size)) for size in (80, 101)]
    texts += [
        make_numbered_words("chain", range(start, start + 100))
        for start in range(90, -1, -10)
    ]
    groups_df = near_duplicates.find_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=2)
    )
    assert to_multiset(groups_df) == to_multiset(
        reference_near_duplicates(dict(enumerate(texts)), 2)
    )


def test_groups_match_reference_for_dense_cluster_near_threshold(spark):
    rng = random.Random(2)
    texts = [make_random_text(rng, 100)]
    for _ in range(400):
        texts.append(mutate_text(rng, rng.choice(texts[:40]), rng.randint(3, 7)))
    texts = rng.sample(texts[1:], 400) + [texts[9]] * 200
    expected = reference_near_duplicates(dict(enumerate(texts)), 2)
    assert 20 < sum(row[-1] for row in expected) < 300
    groups_df = near_duplicates.find_duplicate_groups(
        documents(spark, texts), MinHash(2), block_documents=8
    )
    assert to_multiset(groups_df) == to_multiset(expected)


def test_deduplication_keeps_one_full_row_per_group_with_null_or_duplicate_ids(spark):
    first_text, second_text = (
        make_random_text(random.Random(seed), 200) for seed in (3, 4)
    )
    expected_pairs = [
        (1, first_text),
        (1, "other"),
        (None, second_text),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs_df = documents(
        spark,
        [
            *expected_pairs,
            (1, first_text),
            (None, first_text),
            (2, f"{first_text} more"),
        ],
    )
    assert to_multiset(near_duplicates.remove_near_duplicates(docs_df)) == to_multiset(
        documents(spark, expected_pairs)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference_on_sample_data(spark, sample_tables):
    expected = reference_near_duplicates(read_sample_texts(sample_tables), 2)
    assert to_multiset(jobs.near_duplicate_groups(spark, sample_tables)) == to_multiset(
        expected
    )
