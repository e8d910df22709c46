"""Near-duplicate grouping with b-bit MinHash, without enumerating all pairs in large groups.

Documents with identical shingle sets are deduplicated to one representative. Representatives that
match on a MinHash band share an LSH bucket. Packed signatures filter out most pairs in a bucket
with a few popcounts, and an edge is only accepted once verified against the full shingle sets.

A group only needs enough edges to be connected. Each document is therefore first compared with a
few bucket leaders, which connects even a very large group in linear time. Pairs that share a bucket
but are still disconnected are then compared in bounded-size tiles, which emit only the edges that
merge two groups.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm import arrays, batches
from larder.llm.components import components
from larder.llm.corpus import add_surrogate_key, workspace
from larder.llm.minhash import MinHash
from larder.llm.texts import matrix_to_binary, binary_to_matrix
from larder.operators.joins import skew_join
from larder.storage.scratch import Scratch, materialize

MAX_LEADER_CANDIDATES = 3

# A tile compares two blocks of a bucket. A document with many shingles is weighted as several.
DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_DOCUMENT = 8192
PAIRS_PER_STEP = 2**15

SKETCH_SCHEMA = "size long, digest long, signature binary, bands array<long>"
EDGE_SCHEMA = "left long, right long"
CANDIDATES_SCHEMA = "tile long, key long, label long, mates array<long>"


def find_duplicate_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are connected if the
    Jaccard similarity of their shingle sets is at least `scheme.min_percent`. component_id is the
    first doc_id in the connected component, and kept flags that document in each group.

    Documents with null text or no words match nothing. Rows with a null or duplicate id are treated
    as separate documents, ordered by `corpus.add_surrogate_key`, so only one copy of a duplicated
    row is kept.
    """
    texts = add_surrogate_key(docs.select("doc_id", "text")).select("key", "document.*")
    groups = _compute_groups(texts, scheme, block_documents)
    component_ids = groups.where("key = label").select(
        "label", F.col("doc_id").alias("component_id")
    )
    return groups.join(component_ids, "label").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        (F.col("key") == F.col("label")).alias("kept"),
    )


def remove_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, with all their original columns."""
    keyed_docs = add_surrogate_key(docs)
    texts = keyed_docs.select("key", "document.doc_id", "document.text")
    groups = _compute_groups(texts, scheme, DOCUMENTS_PER_BLOCK)
    duplicate_keys = materialize(groups.where("key != label").select("key"))
    return keyed_docs.join(duplicate_keys, "key", "left_anti").select("document.*")


def _compute_groups(
    texts: DataFrame, scheme: MinHash, block_documents: int
) -> DataFrame:
    """Return (key, doc_id, size, label), where label is the smallest key in the group."""
    with workspace(texts.sparkSession, "near-duplicates") as scratch:
        sketch_udf = batches.make_struct_udf(_sketches, SKETCH_SCHEMA, scheme=scheme)
        with_sketch = texts.select("key", "doc_id", sketch_udf("text").alias("sketch"))
        sketches = scratch.write(with_sketch.select("key", "doc_id", "sketch.*"))
        by_sketch = sketches.where("size > 0").groupBy(
            "size", "digest", "signature", "bands"
        )
        representatives = scratch.write(by_sketch.agg(F.min("key").alias("key")))
        members = scratch.write(_find_shared_buckets(representatives))

        shingle_udf = batches.make_struct_udf(
            _shingle_lists, "shingles array<long>", scheme=scheme
        )
        candidates = scratch.write(
            representatives.join(members.select("key").distinct(), "key")
        )
        candidate_texts = texts.join(candidates.select("key"), "key")
        shingle_sets = scratch.write(
            candidate_texts.select(
                "key", shingle_udf("text")["shingles"].alias("shingles")
            )
        )

        labels = components(
            _find_leader_edges(members, candidates, shingle_sets, scheme), scratch
        )
        tiles = _assign_tiles(
            _join_labels(candidates, labels), members, block_documents, scratch
        )
        edges = _find_tile_edges(tiles, shingle_sets, scheme).unionByName(
            labels.toDF("right", "left")
        )
        set_labels = _join_labels(
            representatives.select("key", "size", "digest"), components(edges, scratch)
        )
        labeled = sketches.join(set_labels.drop("key"), ["size", "digest"], "left")
        label = F.coalesce("label", "key").alias("label")
        return materialize(labeled.select("key", "doc_id", "size", label))


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return (bucket, key, leader) for buckets with multiple keys. The leader is the smallest."""
    entries = representatives.select(F.explode("bands").alias("bucket"), "key")
    key_ranges = entries.groupBy("bucket").agg(
        F.min("key").alias("leader"), F.max("key").alias("last")
    )
    return skew_join(entries, key_ranges.where("leader < last").drop("last"), "bucket")


def _join_pair_values(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    for side in ("right", "left"):
        pairs = pairs.join(
            lookup_df.select("key", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, shingle_sets: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return verified edges from each document to its top leaders by estimated similarity."""
    pairs = (
        members.where("leader < key")
        .select("leader", "key")
        .toDF("left", "right")
        .distinct()
    )
    estimate_udf = batches.make_struct_udf(_estimates, "value double", scheme=scheme)
    rank = F.row_number().over(
        Window.partitionBy("right").orderBy(F.desc("estimate"), "left")
    )
    top_pairs = (
        _join_pair_values(pairs, candidates, "signature")
        .withColumn(
            "estimate", estimate_udf("left_signature", "right_signature")["value"]
        )
        .withColumn("place", rank)
        .where(
            (F.col("estimate") >= scheme.min_estimate())
            & (F.col("place") <= MAX_LEADER_CANDIDATES)
        )
    )
    left = F.col("left_shingles")
    right = F.col("right_shingles")
    sizes = (
        F.size(column).cast("long")
        for column in (F.array_intersect(left, right), left, right)
    )
    with_shingles = _join_pair_values(
        top_pairs.select("left", "right"), shingle_sets, "shingles"
    )
    return with_shingles.where(scheme.is_similar(*sizes)).select("left", "right")


def _assign_tiles(
    candidates: DataFrame, members: DataFrame, block_documents: int, scratch: Scratch
) -> DataFrame:
    """Return one row per candidate and tile. side is 0 when a block is compared with itself.

    The largest group in a bucket does not need to be compared with itself. In a large bucket, the
    other groups are therefore assigned to the leading blocks and the largest group to the rest.
    Each tile pairs a leading block with itself or a later block. Single-group buckets are skipped.
    """
    candidates = scratch.write(candidates)
    load = (
        F.greatest(F.col("size") / SHINGLES_PER_DOCUMENT, F.lit(1.0)) / block_documents
    )
    member_loads = members.join(
        candidates.select("key", "label", load.alias("load")), "key"
    )
    group_loads = member_loads.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    main_load = F.when(F.sum("load") > 1, F.max("load")).otherwise(0)
    bucket_stats = group_loads.groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.max_by("label", "load").alias("main_label"),
        F.ceil(main_load).alias("main_blocks"),
        F.ceil(F.sum("load") - main_load).alias("other_blocks"),
    )
    unresolved = members.join(scratch.write(bucket_stats.where("groups > 1")), "bucket")

    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.col("block")
    in_main = (F.col("label") == F.col("main_label")) & (main_blocks > 0)
    block_id = F.when(in_main, other_blocks + _hash_to_block(main_blocks)).otherwise(
        _hash_to_block(other_blocks)
    )
    partner_count = F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks)
    tile_id = F.xxhash64(
        "bucket", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        unresolved.join(candidates, "key")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_count - 1)))
        .withColumns(
            {"tile": tile_id, "side": F.signum(block - F.col("partner")).cast("int")}
        )
        .select("tile", "side", "bucket", "key", "label", "size", "signature", "bands")
    )


def _hash_to_block(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("key"), block_count)


def _find_tile_edges(
    tiles: DataFrame, shingle_sets: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return edges between labels. Shingle sets are only sent to tiles with a signature match."""
    candidates = batches.map_small_groups(
        tiles, "tile", _plausible_mates, CANDIDATES_SCHEMA, scheme=scheme
    )
    with_shingles = candidates.join(shingle_sets, "key")
    return batches.map_small_groups(
        with_shingles, "tile", _confirm, EDGE_SCHEMA, scheme=scheme
    )


def _sketches(texts: pa.Array, scheme: MinHash) -> tuple:
    shingles, offsets = scheme.shingle_sets(texts)
    minima = scheme.minima(shingles, offsets)
    bands = scheme.band_hashes(minima).view(np.int64)
    return (
        np.diff(offsets),
        arrays.sum_per_row(shingles, offsets).view(np.int64),
        matrix_to_binary(scheme.signatures(minima)),
        batches.to_list_array(
            bands.reshape(-1), np.arange(len(texts) + 1) * bands.shape[1]
        ),
    )


def _shingle_lists(texts: pa.Array, scheme: MinHash) -> tuple:
    shingles, offsets = scheme.shingle_sets(texts)
    return (batches.to_list_array(shingles.view(np.int64), offsets),)


def _estimates(left: pa.Array, right: pa.Array, scheme: MinHash) -> tuple:
    return (
        scheme.estimate(
            binary_to_matrix(left, np.uint64), binary_to_matrix(right, np.uint64)
        ),
    )


def _plausible_mates(
    tiles: pa.RecordBatch, offsets: np.ndarray, scheme: MinHash
) -> tuple:
    """Return the documents in pairs that pass the signature filter.

    Each pair is listed under one of its two documents. A pair that shares several buckets is only
    emitted for the first of them.
    """
    columns = ("tile", "side", "bucket", "key", "label", "size")
    tile, side, bucket, key, label, size = (tiles[name].to_numpy() for name in columns)
    signatures = binary_to_matrix(tiles["signature"], np.uint64)
    bands = tiles["bands"].flatten().to_numpy().reshape(len(key), -1)

    def needs_comparison(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes_compatible = scheme.is_similar(
            np.minimum(size[left], size[right]), size[left], size[right]
        )
        return (
            sizes_compatible
            & (side[left] == -side[right])
            & (label[left] != label[right])
        )

    def passes_signature_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            scheme.estimate(signatures[left], signatures[right])
            >= scheme.min_estimate()
        )

    def is_first_shared_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return bands[left, (bands[left] == bands[right]).argmax(axis=1)] == bucket[left]

    rows = np.arange(len(key))
    pairs_per_row = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
    candidate_pairs = []
    for chunk in arrays.iter_slices(pairs_per_row, PAIRS_PER_STEP):
        counts = pairs_per_row[chunk]
        pairs = np.stack(
            [
                np.repeat(rows[chunk], counts),
                arrays.concat_ranges(rows[chunk] + 1, counts),
            ]
        )
        for predicate in (
            needs_comparison,
            passes_signature_filter,
            is_first_shared_bucket,
        ):
            pairs = pairs[:, predicate(*pairs)]
        candidate_pairs.append(pairs)

    left, right = np.hstack(candidate_pairs)
    rows = np.union1d(left, right)
    neighbors = batches.to_list_array(
        key[right], np.append(np.searchsorted(left, rows), len(left))
    )
    return tile[rows], key[rows], label[rows], neighbors


def _confirm(tiles: pa.RecordBatch, offsets: np.ndarray, scheme: MinHash) -> tuple:
    values, set_offsets = batches.flatten_list_array(tiles["shingles"])
    shingle_sets = np.split(values.to_numpy().view(np.uint64), set_offsets[1:-1])
    rows = list(
        zip(
            *(tiles[name].to_pylist() for name in ("key", "label", "mates")),
            shingle_sets,
        )
    )
    edges = [
        edge
        for start, end in pairwise(offsets)
        for edge in _find_spanning_edges(rows[start:end], scheme)
    ]
    return tuple(np.array(edges, np.int64).reshape(-1, 2).T)


def _find_spanning_edges(
    tile: Sequence[tuple], scheme: MinHash
) -> list[tuple[int, int]]:
    """Verify pairs on their full shingle sets, skipping those already connected in this tile."""
    label_by_key = {key: label for key, label, _, _ in tile}
    shingles_by_key = {key: shingles for key, _, _, shingles in tile}
    parents = {}

    def find_root(key: int) -> int:
        while label_by_key[key] in parents:
            label_by_key[key] = parents[label_by_key[key]]
        return label_by_key[key]

    for key, _, neighbors, shingles in tile:
        for neighbor in neighbors:
            if find_root(key) != find_root(neighbor):
                intersection_size = np.count_nonzero(
                    arrays.find(shingles, shingles_by_key[neighbor]) >= 0
                )
                if scheme.is_similar(
                    intersection_size, len(shingles), len(shingles_by_key[neighbor])
                ):
                    parents[find_root(neighbor)] = find_root(key)
    return list(parents.items())
