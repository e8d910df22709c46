"""Tests for the automaton and benchmark contamination detection against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import arrays, decontamination, jobs
from larder.llm.automaton import Automaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_contamination,
    reference_split_words,
    get_physical_plan,
    make_random_text,
    read_sample_rows,
    read_sample_texts,
)
from tests.support import to_multiset, frame

ITEMS_SCHEMA = "item_id long, text string"


def flatten_with_offsets(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(rows, []), int), arrays.sizes_to_offsets(
        np.array(list(map(len, rows)), int)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.randoms(use_true_random=True),
)
def test_automaton_finds_all_pattern_occurrences(patterns, rng):
    alphabet = [-1, *sum(patterns, []) * 30]
    rows = [rng.choices(alphabet, k=size) for size in (0, 3, 200, 70)]
    symbols, pattern_offsets = flatten_with_offsets(patterns)
    automaton = Automaton(symbols, pattern_offsets[:-1], np.diff(pattern_offsets))
    expected = {
        (offset + start + len(pattern), state)
        for row, offset in zip(rows, flatten_with_offsets(rows)[1])
        for pattern, state in zip(patterns, automaton.final)
        for start in range(len(row))
        if row[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.scan(*flatten_with_offsets(rows)))) == sorted(expected)


@pytest.mark.parametrize("automaton_bytes", [decontamination.AUTOMATON_TEXT_BYTES, 200])
def test_hits_item_ids_and_original_offsets_match_reference(spark, automaton_bytes):
    rng = random.Random(1)
    question = make_random_text(rng, 30).split()
    answer = make_random_text(rng, 12, "äöüßq").split()
    items = [
        (9, " ".join(question[:20])),
        (10, " ".join(question[8:])),
        (10, " ".join(answer)),
        (11, "Zeta-Eta"),
        (11, "Zeta-Eta"),
        (12, " ".join(question[3:6])),
        (None, "theta"),
        (13, None),
        (14, "..."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"🙂 é {', '.join(question).upper()}! {make_random_text(rng, 5)} ({'  '.join(answer)})",
        " ".join(question[10:19]),
        "ends with zeta",
        "eta, zetaeta, THETA",
        f"{make_random_text(rng, 200_000)} zeta\neta",
    ]
    pairs = [*enumerate(texts), (None, texts[8]), (8, texts[8])]
    docs_df = documents(spark, pairs)
    benchmark_df = frame(spark, ITEMS_SCHEMA, items)
    rows = decontamination.find_contamination(
        docs_df, benchmark_df, automaton_bytes=automaton_bytes
    ).collect()
    assert to_multiset([row.doc_id] for row in rows) == to_multiset(
        [doc_id] for doc_id, _ in pairs
    )
    for row in rows:
        text = dict(pairs)[row.doc_id]
        (n_words, hit_indices, item_ids), words = reference_contamination(
            text, items
        ), reference_split_words(text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_indices),
            item_ids,
        )
        first_indices, last_indices = (
            [i for i in sorted(hit_indices) if i + step not in hit_indices]
            for step in (-1, 1)
        )
        spans = [
            (first, last + 1, words[first].start(), words[last].end())
            for first, last in zip(first_indices, last_indices)
        ]
        assert list(map(tuple, row.spans)) == spans

    clean_df = decontamination.remove_contaminated(
        docs_df, benchmark_df, automaton_bytes=automaton_bytes
    )
    expected_pairs = [
        pair for pair in pairs if not reference_contamination(pair[1], items)[1]
    ]
    assert to_multiset(clean_df) == to_multiset(
        documents(spark, expected_pairs)
    ) and "Exchange" not in get_physical_plan(clean_df)


def test_empty_documents_or_benchmark_produce_no_hits(spark):
    result_df = decontamination.find_contamination(
        documents(spark, ["a b"]), frame(spark, ITEMS_SCHEMA, [])
    )
    assert list(map(tuple, result_df.collect())) == [(0, 2, 0, [], [])]
    benchmark_df = frame(spark, ITEMS_SCHEMA, [(1, "a")])
    assert decontamination.find_contamination(
        documents(spark, []), benchmark_df
    ).isEmpty()


def test_benchmark_overlap_matches_reference_on_sample_data(spark, sample_tables):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_tables, "benchmark")
    ]
    expected = []
    for doc_id, text in read_sample_texts(sample_tables).items():
        n_words, hit_indices, item_ids = reference_contamination(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_indices),
                len(item_ids),
                digest,
                bool(hit_indices),
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(
        jobs.benchmark_overlap(spark, sample_tables).drop("first_hit_char")
    ) == to_multiset(expected)
