"""Document fingerprints that can recover the paragraphs changed between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's distinct paragraphs: each
digest is added to one cell in each of three subtables. Subtracting two tables cancels the shared
paragraphs, regardless of text length. The difference is decoded by peeling: a pure cell (one with a
single digest) yields that digest, and removing it from its other cells exposes more pure cells. If
peeling stalls, it is retried with larger tables.

A paragraph is a non-blank line with surrounding whitespace trimmed. Null text is treated as empty.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm import arrays, batches
from larder.llm.texts import matrix_to_binary, to_byte_buffer

NUM_SUBTABLES = 3
CELLS_PER_SUBTABLE = 8

# All three fields are sums that wrap on overflow, so a table accepts any number of inserts.
CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])

DIFFERENCE_SCHEMA = (
    "removed array<long>, added array<long>, likeness double, cells long"
)


def paragraph_digests(text: Column) -> Column:
    """Return (digest, paragraph) for each paragraph in order, to resolve the digests in a diff."""
    schema = "paragraphs array<struct<digest long, paragraph string>>"
    return batches.make_struct_udf(_listed_paragraphs, schema)(text)["paragraphs"]


def fingerprint(text: Column, cells_per_subtable: int = CELLS_PER_SUBTABLE) -> Column:
    """Return the text's IBLT as a fixed-length Base64 string."""
    table_udf = batches.make_struct_udf(
        _stored_tables, "cells binary", width=cells_per_subtable
    )
    return F.replace(F.base64(table_udf(text)["cells"]), F.lit("\r\n"))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute a diff like `compare_texts`, using only two stored fingerprints.

    `likeness` is null and the lists are incomplete if too many paragraphs differ for the tables to
    decode, typically more than half the cell count. The same applies if either fingerprint is null
    or their sizes differ.
    """
    compare_udf = batches.make_struct_udf(_compare_stored, DIFFERENCE_SCHEMA)
    return compare_udf(F.unbase64(old), F.unbase64(new))


def compare_texts(
    old: Column, new: Column, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Return the paragraph diff of two versions as a struct, with no limit on the diff size.

    `removed` and `added` are the sorted digests of paragraphs found only in the old or only in the
    new version. `likeness` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    `cells` is the table size at which decoding succeeded, starting from the fingerprint size and
    doubling on each retry. Paragraph order and duplicates are ignored.
    """
    compare_udf = batches.make_struct_udf(
        _compare_growing, DIFFERENCE_SCHEMA, width=cells_per_subtable
    )
    return compare_udf(old, new)


class _Entries(NamedTuple):
    """Digests to insert into (sign 1) or delete from (sign -1) each row's table."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def where(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(*(field[indexer] for field in self))


def _concat_entries(chunks: list[_Entries]) -> _Entries:
    empty = _Entries(
        np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    )
    return _Entries(*map(np.concatenate, zip(empty, *chunks)))


def _split_and_hash_paragraphs(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened paragraphs, their digests, and the per-text offsets."""
    lines, offsets = batches.flatten_list_array(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    data, starts = to_byte_buffer(lines)
    non_empty = np.diff(starts) > 0
    digests = arrays.hash_spans(
        data, starts[:-1][non_empty], np.diff(starts)[non_empty]
    )
    return lines.filter(non_empty), digests, arrays.sizes_to_offsets(non_empty)[offsets]


def _build_entries(texts: pa.Array) -> _Entries:
    digests, offsets = arrays.distinct_per_row(*_split_and_hash_paragraphs(texts)[1:])
    return _Entries(
        arrays.offsets_to_row_indices(offsets), digests, np.ones(len(digests), np.int64)
    )


def _checksum(digests: np.ndarray) -> np.ndarray:
    return arrays.mix64(~digests).astype(np.uint32)


def _create_empty_tables(num_tables: int, width: int) -> list[np.ndarray]:
    return [
        np.zeros((num_tables, NUM_SUBTABLES * width), CELL_DTYPE[name])
        for name in CELL_DTYPE.names
    ]


def _insert(tables: list[np.ndarray], entries: _Entries) -> np.ndarray:
    """Add entries to their rows' tables and return the flat indices of the updated cells."""
    width = tables[0].shape[1] // NUM_SUBTABLES
    slots = arrays.mix64(
        entries.digests[:, None] + arrays.generate_salts(NUM_SUBTABLES, width)
    ) % np.uint64(width)
    subtables = entries.rows[:, None] * NUM_SUBTABLES + np.arange(NUM_SUBTABLES)
    cells = (subtables * width + slots.astype(np.int64)).reshape(-1)
    for field, values in zip(tables, (1, entries.digests, _checksum(entries.digests))):
        deltas = entries.signs.astype(field.dtype) * values
        np.add.at(field.reshape(-1), cells, np.repeat(deltas, NUM_SUBTABLES))
    return cells


def _peel(tables: list[np.ndarray]) -> tuple[_Entries, np.ndarray]:
    """Peel the tables in place; return the recovered entries and a mask of fully decoded tables."""
    counts, digests, checksums = (field.reshape(-1) for field in tables)
    cells, peeled = np.arange(len(counts)), []
    while len(cells):
        cells = cells[np.abs(counts[cells]) == 1]
        signs = counts[cells].astype(np.int64)
        entries = _Entries(
            cells // tables[0].shape[1], digests[cells] * signs.view(np.uint64), signs
        )
        entries = entries.where(
            _checksum(entries.digests) == checksums[cells] * signs.astype(np.uint32)
        )
        entries = entries.where(np.lexsort((entries.digests, entries.rows)))
        entries = entries.where(arrays.run_start_mask(entries.rows, entries.digests))
        cells = _insert(tables, entries._replace(signs=-entries.signs))
        peeled.append(entries)
    return _concat_entries(peeled), ~np.any(
        [field.any(axis=1) for field in tables], axis=0
    )


def _build_diff_columns(
    entries: _Entries, old_sizes: np.ndarray, num_cells: np.ndarray
) -> tuple:
    """Build the `DIFFERENCE_SCHEMA` columns; `num_cells` is 0 for rows that failed to decode."""
    entries = entries.where(np.lexsort((entries.digests.view(np.int64), entries.rows)))
    sides = [entries.where(entries.signs == sign) for sign in (1, -1)]
    offsets = [
        arrays.row_indices_to_offsets(side.rows, len(num_cells)) for side in sides
    ]
    intersection_sizes = old_sizes - np.diff(offsets[0])
    union_sizes = old_sizes + np.diff(offsets[1])
    similarity = np.where(
        union_sizes > 0, intersection_sizes / np.maximum(union_sizes, 1), 1.0
    )
    digest_lists = (
        batches.to_list_array(side.digests.view(np.int64), bounds)
        for side, bounds in zip(sides, offsets)
    )
    return (
        *digest_lists,
        pa.array(similarity, mask=num_cells == 0),
        pa.array(num_cells, mask=num_cells == 0),
    )


def _listed_paragraphs(texts: pa.Array) -> tuple:
    paragraphs, digests, offsets = _split_and_hash_paragraphs(texts)
    batch = pa.record_batch({"digest": digests.view(np.int64), "paragraph": paragraphs})
    return (batches.to_list_array(batch.to_struct_array(), offsets),)


def _stored_tables(texts: pa.Array, width: int) -> tuple:
    tables = _create_empty_tables(len(texts), width)
    _insert(tables, _build_entries(texts))
    return (matrix_to_binary(np.asarray(np.rec.fromarrays(tables, dtype=CELL_DTYPE))),)


def _compare_stored(old: pa.Array, new: pa.Array) -> tuple:
    old_nbytes, new_nbytes = (np.diff(to_byte_buffer(side)[1]) for side in (old, new))
    comparable = (
        (old_nbytes == new_nbytes)
        & (old_nbytes > 0)
        & (old_nbytes % (NUM_SUBTABLES * CELL_DTYPE.itemsize) == 0)
    )
    old_sizes = np.zeros(len(old), np.int64)
    num_cells = np.zeros(len(old), np.int64)
    recovered = []
    for nbytes in np.unique(old_nbytes[comparable]):
        rows = np.flatnonzero(comparable & (old_nbytes == nbytes))
        old_tables, new_tables = (
            to_byte_buffer(side.take(rows))[0].view(CELL_DTYPE).reshape(len(rows), -1)
            for side in (old, new)
        )
        peeled, is_decoded = _peel(
            [old_tables[name] - new_tables[name] for name in CELL_DTYPE.names]
        )
        recovered.append(peeled._replace(rows=rows[peeled.rows]))
        old_sizes[rows] = old_tables["count"].sum(axis=1) // NUM_SUBTABLES
        num_cells[rows[is_decoded]] = old_tables.shape[1]
    return _build_diff_columns(_concat_entries(recovered), old_sizes, num_cells)


def _compare_growing(old: pa.Array, new: pa.Array, width: int) -> tuple:
    versions = [_build_entries(old), _build_entries(new)]
    num_cells = np.zeros(len(old), np.int64)
    recovered = []
    while len(pending_rows := np.flatnonzero(num_cells == 0)):
        old_tables, new_tables = (
            _create_empty_tables(len(pending_rows), width) for _ in versions
        )
        for tables, entries in zip((old_tables, new_tables), versions):
            entries = entries.where(num_cells[entries.rows] == 0)
            _insert(
                tables,
                entries._replace(rows=np.searchsorted(pending_rows, entries.rows)),
            )
        peeled, is_decoded = _peel(
            [
                old_field - new_field
                for old_field, new_field in zip(old_tables, new_tables)
            ]
        )
        recovered.append(
            peeled._replace(rows=pending_rows[peeled.rows]).where(
                is_decoded[peeled.rows]
            )
        )
        num_cells[pending_rows[is_decoded]] = NUM_SUBTABLES * width
        width *= 2
    return _build_diff_columns(
        _concat_entries(recovered),
        np.bincount(versions[0].rows, minlength=len(old)),
        num_cells,
    )
