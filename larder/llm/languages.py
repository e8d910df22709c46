"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector binds (multiplies) its
letter vectors, each rotated by its position. A document profile bundles (sums) its n-gram vectors,
and a language prototype bundles document profiles. The prediction is the prototype with the highest
cosine similarity. Profile size is independent of the alphabet and the text, and training is a sum.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.llm import arrays, batches
from larder.llm.texts import SPACE

UNDETERMINED = "und"

# Exceeds the number of real languages, so a column with higher cardinality is not a language label.
MAX_LANGUAGES = 10_000

# Block size (texts by n-grams) of the matrix multiplications used for bundling.
TEXTS_PER_MATMUL = 32
NGRAMS_PER_MATMUL = 128

# Value ranges up to this size are factorized with a lookup table, larger ones by sorting.
MAX_TABLE_SLOTS = 2**22


class EncodingConfig(NamedTuple):
    """Settings that must match for profiles to be comparable. `dimensions` is a multiple of 64."""

    dimensions: int = 2048
    gram_size: int = 3
    seed: int = 0


class LanguageModel(NamedTuple):
    """One unit-length prototype per entry in `languages`, which is sorted in ascending order."""

    languages: list[str]
    prototypes: np.ndarray
    encoding: EncodingConfig

    def predict(self, text: Column) -> Column:
        """Return a struct of lang_pred and score (cosine similarity to its prototype, at least 0).

        Returns 'und' with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """
        return batches.make_struct_udf(
            _nearest, "lang_pred string, score double", model=self
        )(text)


def train_model(
    examples: DataFrame, encoding: EncodingConfig = EncodingConfig()
) -> LanguageModel:
    """Train one prototype per language from all rows of `examples` (lang, text).

    Rows with no language or no letters are ignored. Duplicate rows are counted each time.
    """
    ddl = "lang string, bundle array<long>"
    schema = batches.ddl_to_arrow_schema(ddl)

    def sum_partition_profiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches.split_batches(record_batches):
            for language, partial_sum in _sum_profiles_by_language(
                *batch.columns, encoding
            ):
                totals[language] = totals.get(language, 0) + partial_sum
        yield batches.to_record_batch([list(totals), list(totals.values())], schema)

    labelled = examples.select(F.col("lang").cast("string"), "text").dropna()
    sums = (
        labelled.mapInArrow(sum_partition_profiles, ddl)
        .select("lang", F.posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .limit(MAX_LANGUAGES * encoding.dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if sums.num_rows > MAX_LANGUAGES * encoding.dimensions:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = (
        sums["total"].to_numpy().reshape(-1, encoding.dimensions).astype(np.float64)
    )
    return LanguageModel(
        sums["lang"].unique().to_pylist(), _l2_normalize(prototypes), encoding
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id and the `LanguageModel.predict` fields for every row, including duplicates."""
    prediction = model.predict(F.col("text")).alias("prediction")
    return docs.select("doc_id", prediction).select("doc_id", "prediction.*")


class _NgramCounts(NamedTuple):
    """The distinct n-grams in a batch of texts, with their log-scaled counts."""

    alphabet: np.ndarray
    letters: np.ndarray
    """Indices into the code points in `alphabet`, with shape (positions, n-grams)."""
    weights: np.ndarray
    """1 + floor(log2(count)), or 0 if absent, with shape (texts, n-grams)."""


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices of a non-negative array."""
    num_slots = int(values.max(initial=0)) + 1
    if num_slots > MAX_TABLE_SLOTS:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(num_slots, bool)
    lookup = np.empty(num_slots, np.int64)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup[values]


def _normalize_code_point(point: int) -> int:
    """Lowercase letters, keep combining marks, and map everything else to a space."""
    character = chr(point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _count_ngrams(texts: pa.Array, ngram_size: int) -> _NgramCounts:
    """Count character n-grams after normalizing to a single space before and after each word."""
    padded = [
        f" {text} " if any(map(str.isalpha, text or "")) else ""
        for text in texts.tolist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32).astype(
        np.int64
    )
    characters, char_indices = _factorize(code_points)
    alphabet, char_to_letter = _factorize(
        np.array([SPACE, *map(_normalize_code_point, characters.tolist())])
    )
    letters = char_to_letter[1:][char_indices]
    rows = np.repeat(np.arange(len(padded), dtype=np.uint8), list(map(len, padded)))
    keep_mask = arrays.run_start_mask(letters, rows) | (letters != 0)
    letters = letters[keep_mask]
    rows = rows[keep_mask]

    ngram_letters = np.arange(len(alphabet))[None, :]
    ngram_ids = letters
    for position in range(1, ngram_size):
        ngram_keys, ngram_ids = _factorize(
            ngram_ids[:-1] * len(alphabet) + letters[position:]
        )
        ngram_letters = np.vstack(
            [ngram_letters[:, ngram_keys // len(alphabet)], ngram_keys % len(alphabet)]
        )
    shape = (len(padded), ngram_letters.shape[1])
    flat_indices = rows[: len(ngram_ids)].astype(np.int64) * shape[1] + ngram_ids
    counts = np.bincount(
        flat_indices[rows[: len(ngram_ids)] == rows[ngram_size - 1 :]],
        minlength=np.prod(shape),
    )
    weights = np.frexp(counts.astype(np.float32))[1]
    return _NgramCounts(
        alphabet, ngram_letters, weights.reshape(shape).astype(np.float32)
    )


def _bundle_ngrams(ngrams: _NgramCounts, encoding: EncodingConfig) -> np.ndarray:
    """Compute one profile per row of weights. A set bit encodes -1, so binding is an XOR."""
    salts = arrays.generate_salts(encoding.dimensions // 64, encoding.seed)
    letter_vectors = arrays.mix64(
        ngrams.alphabet.astype(np.uint64)[:, None] * arrays.GAMMA + salts
    )
    ngram_vectors = np.zeros((ngrams.letters.shape[1], len(salts)), np.uint64)
    for position, letters in enumerate(ngrams.letters):
        ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[letters]
    negative_weights = np.zeros((len(ngrams.weights), encoding.dimensions), np.float32)
    for start in range(0, len(ngram_vectors), NGRAMS_PER_MATMUL):
        chunk = slice(start, start + NGRAMS_PER_MATMUL)
        bits = np.unpackbits(ngram_vectors[chunk].view(np.uint8), axis=1)
        negative_weights += ngrams.weights[:, chunk] @ bits.astype(np.float32)
    return (
        ngrams.weights.sum(axis=1, keepdims=True, dtype=np.float64)
        - 2 * negative_weights
    )


def _iter_ngram_batches(
    texts: pa.Array, encoding: EncodingConfig
) -> Iterator[_NgramCounts]:
    for start in range(0, len(texts), TEXTS_PER_MATMUL):
        yield _count_ngrams(texts[start : start + TEXTS_PER_MATMUL], encoding.gram_size)


def _sum_profiles_by_language(
    languages: pa.Array, texts: pa.Array, encoding: EncodingConfig
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield partial profile sums per language. They are integers, so merge order is irrelevant."""
    labels = languages.dictionary_encode()
    for label_index, language in enumerate(labels.dictionary.to_pylist()):
        for ngrams in _iter_ngram_batches(
            texts.filter(labels.indices.to_numpy() == label_index), encoding
        ):
            if ngrams.weights.any():
                combined = ngrams._replace(
                    weights=ngrams.weights.sum(axis=0, keepdims=True)
                )
                yield language, _bundle_ngrams(combined, encoding)[0].astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _nearest(texts: pa.Array, model: LanguageModel) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    predictions, scores = [], []
    for ngrams in _iter_ngram_batches(texts, model.encoding):
        similarities = (
            _l2_normalize(_bundle_ngrams(ngrams, model.encoding)) @ model.prototypes.T
        )
        for best_index, has_letters in zip(
            similarities.argmax(axis=1), ngrams.weights.any(axis=1)
        ):
            predictions.append(
                model.languages[best_index] if has_letters else UNDETERMINED
            )
        scores.append(similarities.max(axis=1).clip(0, 1))
    return predictions, np.concatenate(scores)
