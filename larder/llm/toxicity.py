"""Score toxicity severity with ordinal regression on word and stem features.

A single weight vector scores each text, and ordered thresholds convert the score to per-grade
probabilities. Features indicate that a word or stem occurs, or occurs more than once. Weights are
non-negative, so adding benign text cannot mask toxic content. Stems generalize to unseen word forms.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays, batches, ordinal
from larder.llm.corpus import workspace
from larder.llm.texts import PUNCTUATION_TRANSLATION, split_words

STEM_BYTES = (4, 5, 6, 7)

# A feature is selected only if its toxic rate reaches this purity, on a scale from the base rate (0)
# to always toxic (1), and its G statistic shows that the association is significant.
MIN_PURITY = 0.5
MIN_EVIDENCE = 12.0

# A feature's L1 penalty is inversely proportional to its G statistic.
LASSO_AT_MIN_EVIDENCE = 1.0
RIDGE = 0.003
DROPOUT = 0.5

SCORE_SCHEMA = "severity double, grade int, toxic_probability double, toxic boolean"


class ToxicityModel(NamedTuple):
    """Hashed feature weights and the ordinal scale that maps scores to ascending `grades`."""

    features: arrays.HashIndex
    weights: np.ndarray
    scale: ordinal.OrdinalScale
    grades: np.ndarray

    def score(self, text: Column, cutoff: float = 0.5) -> Column:
        """Return a struct of severity (expected grade), grade (median grade), toxic_probability
        (probability of a grade above 0) and toxic (whether that probability is at least `cutoff`).

        Null or empty text has no features and gets the lowest possible severity.
        """
        return batches.make_struct_udf(
            _severities, SCORE_SCHEMA, model=self, cutoff=cutoff
        )(text)


def fit(
    docs_df: DataFrame,
    grades: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 50_000,
    max_entries: int = 5_000_000,
) -> ToxicityModel:
    """Train on the documents in `docs_df` (doc_id, text) labeled in `grades` (doc_id, grade).

    Grade 0 is non-toxic, and higher integers are more severe. Null grades and ids are ignored, and
    a document with several grades uses the highest. With only one distinct grade, the model always
    predicts it; with none, it predicts 0.

    Training uses a hash sample of about `max_examples` labeled documents, or all if there are fewer.
    Features are counted and filtered on the cluster. The top features, up to `max_features` and
    `max_entries` total occurrences, form a sparse matrix that is collected and fitted on the driver.
    """
    labels_df = grades.select("doc_id", "grade").dropna()
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade")
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(labels_df.count(), 1))) < max_examples
    )
    with workspace(docs_df.sparkSession, "toxicity") as scratch:
        sample_df = docs_df.select("doc_id", "text").join(
            F.broadcast(labels_df.where(is_sampled)), "doc_id"
        )
        examples_df, metrics = scratch.write_measured(
            sample_df.select("grade", "text"),
            toxic_rate=F.coalesce(F.avg((F.col("grade") > 0).cast("int")), F.lit(0.0)),
        )
        hashes, g_statistics = _select_features(
            examples_df, metrics["toxic_rate"], max_features, max_entries
        )
        candidates = arrays.HashIndex(hashes)
        features_udf = batches.make_struct_udf(
            _feature_lists, "ids array<int>", features=candidates
        )
        grouped_df = examples_df.groupBy(
            "grade", features_udf("text")["ids"].alias("ids")
        ).count()
        matrix = (
            grouped_df.withColumn("ticket", F.xxhash64("grade", "ids"))
            .toArrow()
            .sort_by("ticket")
        )

    ids, offsets = batches.flatten_list_array(matrix["ids"].combine_chunks())
    coo_indices = arrays.offsets_to_row_indices(offsets), ids.to_numpy()
    grade_values, ranks = np.unique(matrix["grade"].to_numpy(), return_inverse=True)
    l1_penalties = (
        LASSO_AT_MIN_EVIDENCE * MIN_EVIDENCE / g_statistics[np.argsort(hashes)]
    )
    counts = matrix["count"].to_numpy()
    weights, scale = ordinal.fit(
        *coo_indices, ranks, counts, l1_penalties, RIDGE, DROPOUT
    )
    active_features = arrays.HashIndex(candidates.hashes[weights > 0])
    grade_values = grade_values if len(grade_values) else np.zeros(1, int)
    return ToxicityModel(active_features, weights[weights > 0], scale, grade_values)


def score_documents(
    docs_df: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return doc_id and the `ToxicityModel.score` fields for every row, including duplicates."""
    score = model.score(F.col("text"), cutoff)
    return docs_df.select("doc_id", score.alias("score")).select("doc_id", "score.*")


def filter_toxic(
    docs_df: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Drop toxic rows, preserving all columns."""
    return docs_df.where(~model.score(F.col("text"), cutoff)["toxic"])


def _select_features(
    examples_df: DataFrame, toxic_rate: float, max_features: int, max_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and G statistics of the features associated with toxic examples."""
    counts_df = batches.map_batches(
        examples_df, _feature_counts, "feature long, toxic long, clean long"
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.sum("clean").alias("c")
    )
    toxic_count, clean_count = F.col("t"), F.col("c")
    doc_freq = toxic_count + clean_count

    def g_test_term(count: Column, rate: float) -> Column:
        return F.coalesce(
            2 * count * F.log(F.try_divide(count, doc_freq * rate)), F.lit(0.0)
        )

    top_features_df = (
        totals_df.where(
            toxic_count >= doc_freq * (toxic_rate + MIN_PURITY * (1 - toxic_rate))
        )
        .withColumn(
            "evidence",
            g_test_term(toxic_count, toxic_rate)
            + g_test_term(clean_count, 1 - toxic_rate),
        )
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .select("feature", "evidence", doc_freq)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    hashes, g_statistics, entry_counts = (
        column.to_numpy() for column in top_features_df.toArrow().columns
    )
    within_limit = np.cumsum(entry_counts) <= max_entries
    return hashes[within_limit].view(np.uint64), g_statistics[within_limit]


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for whole words, then for the stems of each size."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    rows = arrays.offsets_to_row_indices(words.offsets)
    yield rows, words.hashes()
    prefixes = arrays.eight_byte_view(np.pad(words.data, (0, 8)))[words.starts]
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(words.sizes > size)
        yield rows[word_indices], arrays.mix64(
            prefixes[word_indices] & arrays.LOW_BYTE_MASKS[size]
        )


def _build_feature_sets(
    chunks: list[tuple[np.ndarray, np.ndarray]], row_count: int
) -> tuple[np.ndarray, ...]:
    """Build each row's features and their offsets from (row indices, hashes) chunks.

    A hash encodes presence, and its bitwise complement encodes more than one occurrence.
    """
    rows, hashes = (np.concatenate(column) for column in zip(*chunks))
    order = np.argsort(rows, kind="stable")
    offsets = arrays.row_indices_to_offsets(rows[order], row_count)
    hashes = arrays.sort_per_row(hashes[order], offsets)
    is_first = arrays.run_start_mask(hashes, rows[order])
    is_first_or_second = is_first | np.roll(is_first, 1)
    return (
        np.where(is_first, hashes, ~hashes)[is_first_or_second],
        arrays.sizes_to_offsets(is_first_or_second)[offsets],
    )


def _get_feature_indices(
    texts: pa.Array, features: arrays.HashIndex
) -> tuple[np.ndarray, ...]:
    """Return the indices of the known features in each text, and their offsets."""
    lookup = arrays.HashIndex(np.concatenate([features.hashes, ~features.hashes]))
    matches = (
        (rows, hashes, lookup.find(hashes) >= 0)
        for rows, hashes in _hash_features(texts)
    )
    feature_hashes, offsets = _build_feature_sets(
        [(rows[mask], hashes[mask]) for rows, hashes, mask in matches], len(texts)
    )
    ids = features.find(feature_hashes)
    return ids[ids >= 0], arrays.sizes_to_offsets(ids >= 0)[offsets]


def _feature_counts(grades: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    hashes, offsets = _build_feature_sets(list(_hash_features(texts)), len(texts))
    is_toxic = np.repeat(grades.to_numpy() > 0, np.diff(offsets))
    unique_hashes, doc_freqs = np.unique(hashes, return_counts=True)
    toxic_counts = np.bincount(
        np.searchsorted(unique_hashes, hashes[is_toxic]), minlength=len(unique_hashes)
    )
    yield unique_hashes.view(np.int64), toxic_counts, doc_freqs - toxic_counts


def _feature_lists(texts: pa.Array, features: arrays.HashIndex) -> tuple:
    return (batches.to_list_array(*_get_feature_indices(texts, features)),)


def _severities(texts: pa.Array, model: ToxicityModel, cutoff: float) -> tuple:
    ids, offsets = _get_feature_indices(texts, model.features)
    scores = np.bincount(
        arrays.offsets_to_row_indices(offsets), model.weights[ids], len(texts)
    )
    grade_probs = model.scale.chances(scores)
    median_grades = model.grades[(grade_probs.cumsum(axis=1) <= 0.5).sum(axis=1)]
    toxic_probs = grade_probs @ (model.grades > 0)
    return grade_probs @ model.grades, median_grades, toxic_probs, toxic_probs >= cutoff
