"""Detect contamination of training documents by benchmark questions and answers.

Texts are normalized by lowercasing ASCII letters and splitting on ASCII punctuation and whitespace.
Every word n-gram of each benchmark item is added to an Aho-Corasick automaton, which scans each
document once without a shuffle. Matches are mapped back to offsets in the original text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays, batches
from larder.llm.automaton import Automaton
from larder.llm.texts import PUNCTUATION_TRANSLATION, WordSpans, split_words
from larder.storage.scratch import materialize

WINDOW_WORDS = 10

# An automaton uses about 40 bytes per byte of benchmark text in each Python worker.
AUTOMATON_TEXT_BYTES = 4 * 2**20

SPAN_TYPE = "struct<first_word long, end_word long, start long, end long>"
SCAN_SCHEMA = f"n_words long, spans array<{SPAN_TYPE}>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and spans for each row of `docs_df` (doc_id, text).

    `items_df` has columns (item_id, text); a question and its answers may be separate rows with the
    same id. An item shorter than `ngram_size` words is a single n-gram. n_hit counts the words
    covered by any match. spans holds the maximal runs of those words, as word indices and as code
    point offsets in the original text, both zero-based and end-exclusive. item_ids are cast to
    strings, deduplicated and sorted.

    Null text in either input has no words. An item with a null id still matches, but is omitted
    from item_ids. Duplicate documents are each scanned; duplicate items have no effect.

    Benchmark text exceeding `automaton_bytes` is sharded across automata, with one scan per shard.
    """
    scans = _iter_scan_columns(items_df, ngram_size, automaton_bytes)
    join_key = F.struct("doc_id", F.xxhash64("text")).alias("row")
    matches_df = docs_df.select(join_key, next(scans).alias("scan")).select(
        "row", "scan.*"
    )
    for scan in scans:
        shard_matches_df = docs_df.select(join_key, scan.alias("more")).where(
            F.size("more.spans") > 0
        )
        matches_df = matches_df.join(
            materialize(shard_matches_df.distinct()), "row", "left"
        ).select(
            "row",
            "n_words",
            _merge_spans(F.coalesce(F.concat("spans", "more.spans"), "spans")).alias(
                "spans"
            ),
            F.coalesce(F.array_union("item_ids", "more.item_ids"), "item_ids").alias(
                "item_ids"
            ),
        )
    zero = F.lit(0).cast("long")
    hit_count = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    item_ids = F.sort_array("item_ids").alias("item_ids")
    return matches_df.select(
        "row.doc_id", "n_words", hit_count.alias("n_hit"), item_ids, "spans"
    )


def remove_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` would find a match, preserving all columns."""
    for shard_index, scan in enumerate(
        _iter_scan_columns(items_df, ngram_size, automaton_bytes)
    ):
        # Materialize between scans so that a task never holds two automata at once.
        docs_df = (materialize(docs_df) if shard_index else docs_df).where(
            F.size(scan["spans"]) == 0
        )
    return docs_df


class _BenchmarkIndex(NamedTuple):
    vocabulary: arrays.HashIndex
    automaton: Automaton
    item_ids: pa.Array
    final_states: np.ndarray
    """Sorted states, each repeated once per item that has an n-gram ending in it."""
    final_items: np.ndarray


def _iter_scan_columns(
    items_df: DataFrame, ngram_size: int, automaton_bytes: int
) -> Iterator[Column]:
    """Yield one expression per benchmark shard that scans the `text` column."""
    items_df = items_df.select(F.col("item_id").cast("string"), "text")
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shard_count = -(-total_bytes // automaton_bytes)
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(shard_count))
    for shard_index in range(shard_count):
        shard = (
            items_df.where((item_shard == shard_index) & (F.col("text") != ""))
            .distinct()
            .toArrow()
        )
        benchmark = _build_index(
            *(column.combine_chunks() for column in shard.columns), ngram_size
        )
        broadcast_index = batches.broadcast(items_df.sparkSession, benchmark)
        yield batches.make_struct_udf(_scan_texts, SCAN_SCHEMA, shared=broadcast_index)(
            "text"
        )


def _build_index(
    item_ids: pa.Array, texts: pa.Array, ngram_size: int
) -> _BenchmarkIndex:
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    vocabulary = arrays.HashIndex(hashes)
    sizes = np.minimum(word_counts, ngram_size)
    ngram_counts = np.where(word_counts > 0, word_counts - sizes + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], ngram_counts)
    automaton = Automaton(
        vocabulary.find(hashes), starts, np.repeat(sizes, ngram_counts)
    )

    encoded_ids = item_ids.dictionary_encode()
    item_indices = np.repeat(encoded_ids.indices.fill_null(-1).to_numpy(), ngram_counts)
    state_item_pairs = np.unique(
        np.stack([automaton.final, item_indices])[:, item_indices >= 0], axis=1
    )
    return _BenchmarkIndex(
        vocabulary,
        automaton,
        encoded_ids.dictionary,
        *np.ascontiguousarray(state_item_pairs),
    )


def _scan_texts(texts: pa.Array, shared: Broadcast) -> tuple:
    benchmark: _BenchmarkIndex = shared.value
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    symbols = benchmark.vocabulary.find(words.hashes())
    ends, states = benchmark.automaton.scan(symbols, words.offsets)
    starts = ends - benchmark.automaton.depth[states]
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    spans = _to_char_spans(words, *arrays.merge_spans(row_indices, starts, ends))
    return (
        np.diff(words.offsets),
        spans,
        _collect_item_ids(benchmark, row_indices, states, len(texts)),
    )


def _to_char_spans(
    words: WordSpans, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert global word spans to per-text word indices and code point offsets."""
    continuation_positions = np.flatnonzero(words.data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_positions, byte_offsets)

    text_starts = to_char_offsets(words.text_starts[row_indices])
    fields = {
        "first_word": starts - words.offsets[row_indices],
        "end_word": ends - words.offsets[row_indices],
        "start": to_char_offsets(words.starts[starts]) - text_starts,
        "end": to_char_offsets(words.starts[ends - 1] + words.sizes[ends - 1])
        - text_starts,
    }
    offsets = arrays.row_indices_to_offsets(row_indices, len(words.offsets) - 1)
    return batches.to_list_array(pa.record_batch(fields).to_struct_array(), offsets)


def _collect_item_ids(
    benchmark: _BenchmarkIndex,
    row_indices: np.ndarray,
    states: np.ndarray,
    row_count: int,
) -> pa.Array:
    row_indices, states = np.divmod(np.unique(row_indices << 32 | states), 2**32)
    low, high = (
        np.searchsorted(benchmark.final_states, states + step) for step in (0, 1)
    )
    item_indices = benchmark.final_items[arrays.concat_ranges(low, high - low)]
    offsets = arrays.row_indices_to_offsets(
        np.repeat(row_indices, high - low), row_count
    )
    item_indices, offsets = arrays.distinct_per_row(item_indices, offsets)
    return batches.to_list_array(benchmark.item_ids.take(item_indices), offsets)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from two scans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span
        for name in ("end_word", "end"):
            extended_span = extended_span.withField(
                name, F.greatest(last_span[name], span[name])
            )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        should_merge = span["first_word"] <= last_span["end_word"]
        return F.when(should_merge, merged_spans).otherwise(F.array_append(acc, span))

    return F.aggregate(
        F.sort_array(spans), F.array().cast(f"array<{SPAN_TYPE}>"), merge_span
    )
