"""Tests that temperature weights reach the target entropy and sampling follows the weights."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.llm import jobs, mixing
from larder.llm.mixing import MixtureConfig
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

SIZES = np.array([10**13, 10**11, 3 * 10**10, 10**9])


def entropy(weights: np.ndarray) -> float:
    probabilities = weights / weights.sum()
    return -(probabilities * np.log(probabilities)).sum()


def compute_weights(spark, config: MixtureConfig) -> tuple[np.ndarray, float]:
    sources_df = frame(spark, "source int, n_tokens long", enumerate(SIZES.tolist()))
    rows = sorted(mixing.compute_source_weights(sources_df, config).collect())
    return np.array([row.weight for row in rows]), rows[0].exponent


@pytest.mark.parametrize("evening", [0, 0.4, 1])
def test_exponent_achieves_target_entropy(spark, evening):
    weights, exponent = compute_weights(spark, MixtureConfig(evening, max_epochs=10**6))
    target_entropy = entropy(SIZES) + evening * (np.log(4) - entropy(SIZES))
    assert entropy(weights) == pytest.approx(target_entropy, abs=1e-6)
    np.testing.assert_allclose(weights, SIZES**exponent / (SIZES**exponent).sum())


def test_max_epochs_constrains_exponent(spark):
    weights, _ = compute_weights(spark, MixtureConfig(1, max_epochs=3, budget=0.5))
    assert 2.9999 < (weights * 0.5 * SIZES.sum() / SIZES).max() <= 3
    with pytest.raises(InputError):
        compute_weights(spark, MixtureConfig(max_epochs=1, budget=2))


def test_fills_each_source_budget_with_full_epochs_and_one_partial_epoch(spark):
    rng = random.Random(1)
    sources = ["hot"] * 2000 + ["small"] * 150 + [None] * 300
    rows = [
        (doc_id, "w " * rng.randint(1, 30), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    mixture_df = mixing.sample_mixture(docs_df)
    sampled_rows = mixture_df.collect()
    assert "Python" not in get_physical_plan(mixture_df)
    assert set(to_multiset(row.document for row in sampled_rows)) <= set(
        to_multiset(docs_df)
    )
    repartitioned_mixture_df = mixing.sample_mixture(docs_df.repartition(3))
    assert to_multiset(repartitioned_mixture_df["document", "epoch"]) == to_multiset(
        mixture_df["document", "epoch"]
    )

    total_tokens = sum(len(row[1]) // 2 for row in rows)
    for source in set(sources):
        source_rows = [row for row in sampled_rows if row.document.source == source]
        assert (
            0
            <= sum(row.n_tokens for row in source_rows)
            - round(source_rows[0].weight * total_tokens)
            < 30
        )
        counts_by_id = Counter(row.document.doc_id for row in source_rows)
        counts = [
            counts_by_id[doc_id]
            for doc_id, name in enumerate(sources)
            if name == source
        ]
        assert max(counts) - min(counts) == 1 and (min(counts) == 0) == (
            source == "hot"
        )
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(
            source_rows[0].weight * total_tokens / 2, rel=0.15
        )

    small_source_order = sorted(
        (row.position, row.document.doc_id)
        for row in sampled_rows
        if row.document.source == "small"
    )
    first_epoch, second_epoch = (
        [doc_id for _, doc_id in small_source_order[start : start + 150]]
        for start in (0, 150)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_proportional_mixture_samples_edge_case_rows_once_and_skips_zero_token_sources(
    spark,
):
    long_text = "w " * 500_000
    pairs = [(None, "a b"), (1, None), (2, ""), (3, "c"), (3, "c"), (4, long_text)]
    rows = [(*pair, None, source) for pair in pairs for source in ("", None)]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, [*rows, (5, None, None, "blank")])
    assert to_multiset(
        mixing.sample_mixture(docs_df, MixtureConfig(evening=0)).select("document.*")
    ) == to_multiset(rows)


def test_uses_provided_token_counts_and_handles_empty_input(spark):
    mixture_df = mixing.sample_mixture(
        documents(spark, ["a"] * 10), MixtureConfig(budget=2.5), F.lit(4)
    )
    assert to_multiset(mixture_df["n_tokens", "epoch"]) == {
        (4, 0): 10,
        (4, 1): 10,
        (4, 2): 5,
    }
    assert mixing.sample_mixture(documents(spark, [])).isEmpty()


def test_source_mixture_matches_weights_on_sample_data(spark, larger_tables):
    totals_df = (
        jobs.source_mixture(spark, larger_tables)
        .groupBy("source", "weight")
        .sum("n_tokens")
    )
    _, weights, token_counts = zip(*totals_df.collect())
    np.testing.assert_allclose(
        np.array(token_counts) / sum(token_counts), weights, atol=0.015
    )
