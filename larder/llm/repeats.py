"""Exact substring deduplication with a range-partitioned suffix array.

A window is a substring of the minimum length, and is a duplicate if it also occurs earlier. Range
partitioning every suffix would shuffle a hundred times the size of the corpus. Adjacent windows are
therefore shuffled together in a frame around their anchor, a suffix that equal windows all select.

1. Anchors with a unique prefix cannot be part of a repeat, and are filtered out.
2. The remaining suffixes are bucketed by prefix using sampled splitters. Ties are broken by a hash
   of the position, so a passage that occurs a billion times is spread evenly over many buckets.
3. Each bucket is sorted with multikey quicksort, which makes equal windows adjacent.
4. Suffixes that share a splitter's prefix may have duplicates across that boundary. Those not yet
   marked as duplicates are sorted again by a longer prefix, until no boundary splits a tie.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.llm import arrays, batches
from larder.llm.corpus import add_surrogate_key, workspace
from larder.llm.splitters import sample_splitters
from larder.llm.suffixes import TOKEN_BYTES, iter_anchored_runs, multikey_quicksort
from larder.llm.texts import (
    to_binary_array,
    matrix_to_binary,
    to_byte_buffer,
    binary_to_matrix,
)
from larder.storage.scratch import Scratch, materialize

MIN_BYTES = 100
SUFFIXES_PER_BUCKET = 2**15
MIN_SUFFIXES_PER_BUCKET = 16

# Anchor prefix length (`lead`) as a fraction of the window, for the first two sort passes.
# Longer prefixes distinguish more suffixes but need more anchors; later passes use the full window.
PREFIX_FRACTIONS = (0.32, 0.8)

WINDOWS_PER_SORT = 2**17

# Column 0 of a frame is at byte offset `origin` in its document. Its windows start in columns
# `first` to `last`, and its anchor in column (window - lead). Bytes outside its windows are zeroed.
FRAME_SCHEMA = "key long, origin int, first int, last int, frame binary"

# A duplicate span or, if text is not null, a span still to be compared across a bucket boundary.
MATCH_SCHEMA = "key long, start int, end int, text binary"

REMOVAL_SCHEMA = "n_bytes long, spans array<struct<start long, end long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return doc_id, n_bytes, spans, kept and kept_text for each row of `docs` (doc_id, text).

    A byte is removed if it is part of a substring of `min_bytes` bytes that also starts earlier: in
    a document with a smaller id, or earlier in the same one. Substrings may overlap, never cross
    documents, and are matched against the original input. spans holds the maximal removed ranges as
    zero-based, end-exclusive byte offsets. kept holds the remaining bytes; kept_text is the same as
    a string, with U+FFFD replacing any partially removed character.

    Null text is treated as empty. Rows with a null or duplicate id are treated as separate
    documents, ordered by `corpus.add_surrogate_key`, so the first copy of a duplicated row keeps
    the passages that are removed from later copies.
    """
    if min_bytes < TOKEN_BYTES or bucket_size < MIN_SUFFIXES_PER_BUCKET:
        raise InputError(
            f"need {TOKEN_BYTES} bytes and {MIN_SUFFIXES_PER_BUCKET} suffixes at least"
        )
    texts = add_surrogate_key(docs.select("doc_id", "text")).select("key", "document.*")
    with workspace(docs.sparkSession, "repeats") as scratch:
        spans = _find_repeated_spans(
            texts.drop("doc_id"), min_bytes, bucket_size, scratch
        )
        span_list = F.collect_list(F.struct("start", "end")).alias("found")
        spans_by_doc = materialize(
            spans.repartition("key").groupBy("key").agg(span_list)
        )
    remove_spans_udf = batches.make_struct_udf(_cut, REMOVAL_SCHEMA)
    return (
        texts.join(spans_by_doc, "key", "left")
        .select("doc_id", remove_spans_udf("text", "found").alias("cut"))
        .select("doc_id", "cut.*")
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return possibly overlapping (key, start, end) spans that cover all duplicate windows."""
    fractions = chain(PREFIX_FRACTIONS, repeat(1))
    prefix_lengths = (
        max(round(fraction * window), TOKEN_BYTES) for fraction in fractions
    )
    lead = next(prefix_lengths)
    unique_anchors = _find_unique_anchors(texts, window, lead)
    segments = texts.join(unique_anchors, "key", "left").withColumn("start", F.lit(0))
    span_dfs = []
    while True:
        input_df = segments.select("key", "start", "text", "lone")
        frames, metrics = scratch.write_measured(
            batches.map_batches(
                input_df, _frames, FRAME_SCHEMA, window=window, lead=lead
            ),
            suffixes=F.count("*"),
        )
        matches, has_boundaries = _sort_suffixes(
            frames, metrics["suffixes"], bucket_size, window, lead
        )
        if has_boundaries:
            matches = scratch.write(matches)
        span_dfs.append(matches.where(F.col("text").isNull()).drop("text"))
        if not has_boundaries:
            return reduce(DataFrame.unionByName, span_dfs)
        unresolved = matches.where(F.col("text").isNotNull())
        segments = unresolved.withColumn("lone", F.lit(None).cast("array<int>"))
        lead = next(prefix_lengths)


def _find_unique_anchors(texts: DataFrame, window: int, lead: int) -> DataFrame:
    """Return (key, lone), where lone lists the document's anchors with a globally unique prefix."""
    schema = "lead long, key long, anchor int"
    anchors = batches.map_batches(texts, _anchors, schema, window=window, lead=lead)
    return (
        anchors.groupBy("lead")
        .agg(
            F.count("*").alias("n"),
            F.max("key").alias("key"),
            F.max("anchor").alias("anchor"),
        )
        .where(F.col("n") == 1)
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list("anchor").alias("lone"))
    )


def _sort_suffixes(
    frames: DataFrame, suffix_count: int, bucket_size: int, window: int, lead: int
) -> tuple[DataFrame, bool]:
    """Sort suffixes within buckets; return the matches and whether there are multiple buckets."""
    tie_breaker = F.unhex(F.lpad(F.hex(F.xxhash64("key", "origin", "first")), 16, "0"))
    sort_key = F.concat(F.substring("frame", window - lead + 1, lead), tie_breaker)
    boundaries = sample_splitters(frames, sort_key, suffix_count, bucket_size)
    splitters = batches.broadcast(
        frames.sparkSession, np.array(boundaries.to_pylist(), f"S{lead + 8}")
    )
    bucket_udf = batches.make_struct_udf(
        _bucket_numbers, "number int", splitters=splitters
    )
    bucketed = frames.withColumn("bucket", bucket_udf(sort_key)["number"])
    sort_kwargs = {"window": window, "lead": lead, "splitters": splitters}
    matches = batches.map_groups(
        bucketed, "bucket", _sort_bucket, MATCH_SCHEMA, **sort_kwargs
    )
    return matches, len(boundaries) > 0


def _anchors(
    keys: pa.Array, texts: pa.Array, window: int, lead: int
) -> Iterator[tuple]:
    data, offsets = to_byte_buffer(texts)
    for row, _, _, anchor in iter_anchored_runs(data, offsets, window, lead):
        prefixes = sliding_window_view(data, lead)[anchor].reshape(-1)
        hashes = arrays.hash_spans(
            prefixes, np.arange(len(row)) * lead, np.full(len(row), lead)
        )
        yield hashes.view(np.int64), keys.take(row), anchor - offsets[row]


def _frames(
    keys: pa.Array,
    starts: pa.Array,
    texts: pa.Array,
    lone: pa.Array,
    window: int,
    lead: int,
) -> Iterator[tuple]:
    data, offsets = to_byte_buffer(texts)
    unique_anchors, unique_offsets = batches.flatten_list_array(lone)
    is_candidate = np.ones(len(data), bool)
    is_candidate[
        unique_anchors.to_numpy()
        + offsets[arrays.offsets_to_row_indices(unique_offsets)]
    ] = False
    anchor_column = window - lead
    frame_view = sliding_window_view(
        np.pad(data, (anchor_column, window)), anchor_column + window
    )
    columns = np.arange(anchor_column + window)
    start_masks = columns >= np.arange(anchor_column + 1)[:, None]
    end_masks = columns < np.arange(anchor_column + 1)[:, None] + window

    for runs in iter_anchored_runs(data, offsets, window, lead):
        row, first, last, anchor = (field[is_candidate[runs.anchor]] for field in runs)
        first = first - anchor + anchor_column
        last = last - anchor + anchor_column
        frames = frame_view[anchor] * (start_masks[first] & end_masks[last])
        origin = anchor - anchor_column - offsets[row] + starts.to_numpy()[row]
        yield keys.take(row), origin, first, last, matrix_to_binary(frames)


def _bucket_numbers(sort_keys: pa.Array, splitters: Broadcast) -> tuple:
    return (
        np.searchsorted(
            splitters.value, to_byte_buffer(sort_keys)[0].view(splitters.value.dtype)
        ),
    )


def _sort_bucket(
    bucket: pa.RecordBatch, window: int, lead: int, splitters: Broadcast
) -> tuple:
    """Return one bucket's matches. Rows are sorted in corpus order, so a lower index is earlier."""
    bucket = bucket.sort_by([("key", "ascending"), ("origin", "ascending")])
    key, origin, first, last = (
        bucket[name].to_numpy() for name in ("key", "origin", "first", "last")
    )
    frames = binary_to_matrix(bucket["frame"], np.uint8)
    data = frames.reshape(-1)
    width = frames.shape[1]
    anchor_column = window - lead
    frame_starts = np.arange(len(frames)) * width

    prefix_ranks = multikey_quicksort(data, frame_starts + anchor_column, lead)
    frame_ranks = multikey_quicksort(data, frame_starts, width, prefix_ranks)
    order = np.lexsort((last, first, frame_ranks))
    originals = order[
        arrays.run_start_mask(frame_ranks[order], first[order], last[order])
    ]

    # Every window in a duplicate frame is a duplicate; the originals' are sorted individually.
    columns = np.arange(anchor_column + 1)
    is_duplicate = (columns >= first[:, None]) & (columns <= last[:, None])
    is_duplicate[originals] = _flag_duplicate_windows(
        frames, originals, prefix_ranks, is_duplicate[originals], window
    )
    rows, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))

    bucket_id = bucket["bucket"][0].as_py()
    boundaries = splitters.value[max(bucket_id - 1, 0) : bucket_id + 1].astype(
        f"S{lead}"
    )
    prefixes = np.ascontiguousarray(frames[originals, anchor_column:window]).view(
        boundaries.dtype
    )[:, 0]
    boundary_rows = originals[np.isin(prefixes, boundaries)]
    texts = [
        frames[row, first[row] : last[row] + window].tobytes() for row in boundary_rows
    ]

    rows = np.concatenate([rows[::2], boundary_rows])
    starts = origin[rows] + np.concatenate([edges[::2], first[boundary_rows]])
    ends = (
        origin[rows] + np.concatenate([edges[1::2] - 1, last[boundary_rows]]) + window
    )
    return key[rows], starts, ends, [None] * (len(rows) - len(boundary_rows)) + texts


def _flag_duplicate_windows(
    frames: np.ndarray,
    rows: np.ndarray,
    prefix_ranks: np.ndarray,
    window_mask: np.ndarray,
    window: int,
) -> np.ndarray:
    """Flag the windows in `window_mask` that duplicate a window in an earlier row.

    `rows` must be in suffix order. Equal windows share an anchor prefix and a start column.
    """
    is_duplicate = np.zeros_like(window_mask)
    is_candidate = window_mask.T & (
        np.bincount(prefix_ranks[rows])[prefix_ranks[rows]] > 1
    )
    for chunk in arrays.iter_slices(is_candidate.sum(axis=1), WINDOWS_PER_SORT):
        column, index = np.nonzero(is_candidate[chunk])
        column, row = column + chunk.start, rows[index]
        is_group_start = arrays.run_start_mask(column, prefix_ranks[row])
        group_ranks = np.maximum.accumulate(is_group_start * np.arange(len(row)))
        starts = row * frames.shape[1] + column
        ranks = multikey_quicksort(frames.reshape(-1), starts, window, group_ranks)
        earliest_row = np.full(len(row), len(frames))
        np.minimum.at(earliest_row, ranks, row)
        is_duplicate[index, column] = row > earliest_row[ranks]
    return is_duplicate


def _cut(texts: pa.Array, found: pa.Array) -> tuple:
    data, offsets = to_byte_buffer(texts)
    spans, span_offsets = batches.flatten_list_array(found)
    rows = arrays.offsets_to_row_indices(span_offsets)
    rows, starts, ends = arrays.merge_spans(
        rows, *(bound.to_numpy() + offsets[rows] for bound in spans.flatten())
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).reshape(-1), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = arrays.row_indices_to_offsets(rows, len(texts))
    kept_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    removed_spans = batches.to_span_list_array(
        starts - offsets[rows], ends - offsets[rows], span_offsets
    )
    return np.diff(offsets), removed_spans, to_binary_array(kept_bytes, kept_offsets)
