"""Tests for suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.errors import InputError
from larder.llm import jobs, repeats, suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    make_random_text,
    read_sample_texts,
    reference_remove_repeats,
)
from tests.support import to_multiset


def assert_equals_brute_force(spark, texts, min_bytes, suffixes_per_bucket):
    docs_df = documents(spark, list(enumerate(texts))[::-1])
    rows = sorted(
        repeats.remove_repeats(docs_df, min_bytes, suffixes_per_bucket).collect()
    )
    actual = [(bytes(row.kept), list(map(tuple, row.spans))) for row in rows]
    assert actual == reference_remove_repeats(texts, min_bytes)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 0, 1, 255]), min_size=60), st.integers(8, 25))
def test_multikey_quicksort_rank_equals_number_of_smaller_suffixes(values, depth):
    starts = np.arange(len(values) - depth + 1)
    prefixes = [values[start : start + depth] for start in starts]
    ranks = suffixes.multikey_quicksort(np.array(values, np.uint8), starts, depth)
    assert ranks.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


def test_each_window_has_one_content_defined_anchor():
    data = np.random.default_rng(0).integers(0, 2, suffixes.BLOCK_BYTES + 900, np.uint8)
    offsets = np.array([0, 5, 5, 400, len(data)])
    anchor_offset_by_window, starts = {}, []
    for runs in suffixes.iter_anchored_runs(data, offsets, 16, 8):
        for _, first, last, anchor in zip(*runs):
            for start in range(first, last + 1):
                window = data[start : start + 16].tobytes()
                assert (
                    anchor_offset_by_window.setdefault(window, anchor - start)
                    == anchor - start
                )
                starts.append(start)
    assert starts == [*range(5, 385), *range(400, len(data) - 15)]


def test_handles_duplicates_overlaps_and_edge_case_texts(spark):
    rng = random.Random(1)
    passage = make_random_text(rng, 200, "abcdéß")
    long_text = make_random_text(rng, 200_000)
    ascii_text = make_random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        mutate_text(rng, passage, 5),
        f"<{ascii_text}>",
        f"[{ascii_text[:99]}]",
        f"({ascii_text[:100]})",
        ascii_text[120:180],
        ascii_text[180:240],
        "ab" * 200 + "\0" * 150,
        long_text + long_text[:150] + passage,
    ]
    assert_equals_brute_force(spark, texts, 100, repeats.SUFFIXES_PER_BUCKET)


def test_deduplicates_frequent_passage_across_bucket_boundaries(spark):
    rng = random.Random(2)
    frequent_passage = make_random_text(rng, 14)
    texts = [
        f"{make_random_text(rng, 4, 'ab')}{frequent_passage}{make_random_text(rng, 4, 'ab')}"
        for _ in range(200)
    ]
    assert_equals_brute_force(spark, texts + [texts[7]] * 100, 100, 40)


def test_removes_random_repeats_in_binary_alphabet_text(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("\0b", k=rng.randint(0, 200))) for _ in range(40)]
    assert_equals_brute_force(spark, texts, 15, 100)


def test_rows_with_null_or_duplicate_ids_count_as_later_occurrences(spark):
    text = make_random_text(random.Random(4), 40)
    result_df = repeats.remove_repeats(
        documents(spark, [(None, text), (3, text), (3, text)])
    )
    assert to_multiset(result_df["doc_id", "kept_text"]) == to_multiset(
        [(3, text), (3, ""), (None, "")]
    )


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(InputError):
        repeats.remove_repeats(documents(spark, []), min_bytes=7)


def test_repeated_passages_match_reference_on_sample_data(spark, larger_tables):
    texts = read_sample_texts(larger_tables)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            digest,
        )
        for (doc_id, text), (retained_bytes, spans) in zip(
            texts.items(), reference_remove_repeats(texts.values(), 100)
        )
        for digest in [hashlib.sha256(retained_bytes).hexdigest()]
    ]
    assert to_multiset(jobs.repeated_passages(spark, larger_tables)) == to_multiset(
        expected
    )
