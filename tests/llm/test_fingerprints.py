"""Tests for invertible Bloom lookup tables against Python set differences."""

import random

from pyspark.sql import functions as F

from larder.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import frame

OLD, NEW = "old", "new"


def make_versions_df(spark, pairs):
    return with_conflicting_columns(frame(spark, f"{OLD} string, {NEW} string", pairs))


def paragraphs(text: str | None) -> set[str]:
    return {line.strip() for line in (text or "").split("\n")} - {""}


def make_revision_pair(
    rng: random.Random, n_shared: int, n_removed: int, n_added: int
) -> tuple[str, str]:
    common = [make_random_text(rng, 6) for _ in range(n_shared)]
    old, new = (
        common + [make_random_text(rng, 6) for _ in range(n_unique)]
        for n_unique in (n_removed, n_added)
    )
    return "\n".join(old), "\r\n\n".join(rng.sample(new, len(new)))


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [
        make_revision_pair(rng, *rng.choices([0, 1, 2, 5, 40], k=3)) for _ in range(200)
    ]
    pairs += [make_revision_pair(rng, 30_000, 900, 1), ("a\na\nb", "b\na")]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    digests_col = F.concat(
        *(fingerprints.paragraph_digests(F.col(side)) for side in (OLD, NEW))
    )
    diff_col = fingerprints.compare_texts(F.col(OLD), F.col(NEW))
    rows = (
        make_versions_df(spark, pairs).select(OLD, NEW, digests_col, diff_col).collect()
    )
    assert len(rows) == len(pairs)
    for old, new, digests, diff in rows:
        old, new, paragraph_by_digest = paragraphs(old), paragraphs(new), dict(digests)
        assert sorted(map(paragraph_by_digest.get, diff.removed)) == sorted(old - new)
        assert sorted(map(paragraph_by_digest.get, diff.added)) == sorted(new - old)
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert diff.cells >= max(len(old ^ new), 24)


def test_stored_fingerprints_decode_small_diffs_and_return_null_similarity_for_large_diffs(
    spark,
):
    rng = random.Random(2)
    versions_df = make_versions_df(
        spark, [make_revision_pair(rng, 5000, 2, 1), make_revision_pair(rng, 5, 50, 50)]
    ).coalesce(1)
    old, new = (fingerprints.fingerprint(F.col(side)) for side in (OLD, NEW))
    small_diff, large_diff = versions_df.select(
        fingerprints.compare_fingerprints(old, new).alias("stored"),
        fingerprints.compare_texts(F.col(OLD), F.col(NEW)).alias("grown"),
        fingerprints.compare_fingerprints(old, fingerprints.fingerprint(F.col(OLD), 9)),
        fingerprints.compare_fingerprints(old, F.lit(None).cast("string")),
    ).collect()
    assert (
        small_diff.stored == small_diff.grown
        and small_diff.stored.likeness == 5000 / 5003
    )
    assert large_diff.stored.likeness is None and large_diff.grown.likeness == 5 / 105
    assert small_diff[2].likeness is None and small_diff[3].likeness is None


def test_fingerprints_have_fixed_length_and_match_iff_paragraph_sets_match(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\nb", "b\n\n a", "a\nc"]
    versions_df = make_versions_df(spark, [(text, None) for text in texts])
    rows = versions_df.select(OLD, fingerprints.fingerprint(F.col(OLD))).collect()
    distinct_pairs = {
        (frozenset(paragraphs(text)), fingerprint) for text, fingerprint in rows
    }
    assert (
        len(distinct_pairs)
        == len({pair[0] for pair in distinct_pairs})
        == len({pair[1] for pair in distinct_pairs})
    )
    assert {len(fingerprint) for _, fingerprint in rows} == {512}
    assert (
        not make_versions_df(spark, [])
        .select(fingerprints.fingerprint(F.col(OLD)))
        .collect()
    )
