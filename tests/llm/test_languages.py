"""Tests for hyperdimensional language profiles against a reference and on held-out documents."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from larder.llm import arrays, jobs, languages
from tests.llm.support import (
    documents,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

EXAMPLES_SCHEMA = "lang string, text string"

# Alphabets for synthetic languages.
ALPHABETS = {"aa": "aeitnsr", "bb": "aoukmlr", "cc": "абвгде", "dd": "漢字仮名文"}


def profile(text: str) -> np.ndarray:
    """Compute a reference profile by binding and bundling +1/-1 vectors, one n-gram at a time."""

    def encode_char(character: str) -> np.ndarray:
        hashes = arrays.mix64(
            np.array([ord(character)], np.uint64) * arrays.GAMMA
            + arrays.generate_salts(32)
        )
        return 1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int)

    normalized = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    trigram_counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    return sum(
        count.bit_length()
        * np.prod(
            [np.roll(encode_char(char), 64 * i) for i, char in enumerate(trigram)], 0
        )
        for trigram, count in trigram_counts.items()
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (lang, make_random_text(rng, 60, alphabet))
        for lang, alphabet in list(ALPHABETS.items()) * 3
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_examples = [(None, "abc"), ("ee", None), ("ff", "123")]
    return languages.train_model(
        with_conflicting_columns(
            frame(spark, EXAMPLES_SCHEMA, examples + invalid_examples)
        )
    )


def test_score_is_cosine_similarity_of_bundled_ngram_vectors(spark, examples, model):
    text = "Tin-RAIN, 12 tears;\nrain rain"
    prototype = sum(profile(example) for lang, example in examples if lang == "aa")
    cosine = (
        profile(text)
        @ prototype
        / np.linalg.norm(profile(text))
        / np.linalg.norm(prototype)
    )
    (row,) = languages.identify_languages(documents(spark, [text]), model).collect()
    assert row.lang_pred == "aa" and row.score == pytest.approx(cosine)
    assert model.languages == list(ALPHABETS)


def test_long_texts_are_not_truncated_and_texts_without_letters_are_undetermined(
    spark, model
):
    rng = random.Random(2)
    long_text = f"{'tin ' * 300_000} {make_random_text(rng, 3000, ALPHABETS['cc'])}"
    large_alphabet_text = "".join(map(chr, range(0x4E00, 0x6000))) + make_random_text(
        rng, 3000, ALPHABETS["dd"]
    )
    texts = [
        None,
        "",
        "12 ?! \u0301",
        long_text,
        large_alphabet_text,
        (None, "moku"),
        (None, "moku"),
    ]
    rows = languages.identify_languages(documents(spark, texts), model).collect()
    expected = [
        *enumerate(["und", "und", "und", "cc", "dd"]),
        (None, "bb"),
        (None, "bb"),
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, ["abc"])
    tied_model = languages.train_model(
        frame(spark, EXAMPLES_SCHEMA, [("yy", "abc"), ("xx", "abc")])
    )
    assert languages.identify_languages(docs_df, tied_model).first().lang_pred == "xx"
    empty_model = languages.train_model(frame(spark, EXAMPLES_SCHEMA, []))
    assert to_multiset(
        languages.identify_languages(docs_df, empty_model)
    ) == to_multiset([(0, "und", 0.0)])
    assert languages.identify_languages(documents(spark, []), tied_model).isEmpty()


def test_predicts_language_of_held_out_sample_documents(spark, larger_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_rows(larger_tables, "documents")
    }
    rows = jobs.document_languages(spark, larger_tables).collect()
    assert {row[:2] for row in rows} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
