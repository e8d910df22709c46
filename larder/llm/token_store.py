"""Store a tokenized corpus as Arrow files of fixed-length sequences, listed in a manifest.

Each task encodes a sorted range of documents directly into its own files, so text is shuffled once
and token ids are never shuffled. Only files listed in the manifest belong to the store. Spark
commits the manifest, so orphan files from failed or duplicate task attempts are never read.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.llm import batches
from larder.llm.corpus import workspace
from larder.llm.encoding import Encoder
from larder.llm.sequence_files import Documents, read_file, write_file
from larder.llm.texts import to_binary_array
from larder.session import MAX_PARTITIONS
from larder.storage import files

SEQUENCE_LENGTH = 2048
TOKENS_PER_FILE = 2**25

# Tasks and batches are large because each distinct word is encoded only once per task.
TEXT_BYTES_PER_TASK = 2**27
ENCODER_BATCH_BYTES = 2**22

FILE_SCHEMA = "file string, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_json: str,
    eos_token_id: int,
    order_by: Sequence[Column] = (),
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_file: int = TOKENS_PER_FILE,
    bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Tokenize `docs_df` (doc_id, text) into a new store at `store_dir` and return its manifest.

    `eos_token_id` is appended to each document, and is the only token of a null or empty text.
    Documents are sorted by `order_by`, then doc_id (nulls last), then text hash; rows are not
    deduplicated. A file is closed after the first document that brings it to `tokens_per_file`.

    Each task processes about `bytes_per_task` of text, or less if needed to use every core. If
    `store_dir` already contains a store, `InputError` is raised before any data is read or written.
    """
    spark = docs_df.sparkSession
    store_dir = files.qualify_path(spark, store_dir)
    if files.exists(spark, f"{store_dir}/manifest"):
        raise InputError(f"{store_dir} already holds a token store")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    schema = batches.ddl_to_arrow_schema(FILE_SCHEMA)

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(record_batches, None)
        if first_batch is None:
            return
        encoder = Encoder(tokenizer_broadcast.value)
        dtype = (
            np.uint16 if max(encoder.highest_id, eos_token_id) < 2**16 else np.uint32
        )
        chunks = _encode_documents(
            itertools.chain([first_batch], record_batches), encoder, eos_token_id
        )
        for file_index, group in itertools.groupby(
            _split_by_file(chunks, tokens_per_file), lambda x: x[0]
        ):
            file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.arrows"
            file_chunks = (chunk for _, chunk in group)
            counts = write_file(
                f"{store_dir}/sequences/{file_name}",
                file_chunks,
                sequence_length,
                dtype,
            )
            yield batches.to_record_batch(
                [[value] for value in (file_name, *counts)], schema
            )
        # The Python worker is reused, and Arrow's pool would otherwise retain the word cache's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    sort_keys = [*order_by, F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = docs_df.repartitionByRange(
        _task_count(docs_df, bytes_per_task), *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        F.col("doc_id").cast("long"), "text"
    )
    with workspace(spark, "token-store") as scratch:
        files_df = scratch.write(sorted_df.mapInArrow(write_partition, FILE_SCHEMA))
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col(
            "n_tokens"
        )
        files_df.withColumn("start", start_offset).write.parquet(
            f"{store_dir}/manifest"
        )
    return read_manifest(spark, store_dir)


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the manifest: file (full URI), n_documents, n_tokens and start (global token offset)."""
    manifest_df = spark.read.schema(f"{FILE_SCHEMA}, start long").parquet(
        f"{store_dir}/manifest"
    )
    file_uri = F.concat(
        F.lit(f"{files.qualify_path(spark, store_dir)}/sequences/"), "file"
    )
    return manifest_df.withColumn("file", file_uri)


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read doc_id, start, n_tokens and ids for every document from the sequence files.

    start is the document's global token offset, excluding padding. ids holds its token ids,
    including the EOS token, as little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, store_dir).select("file", "start")
    partitioned_df = manifest_df.repartition(
        min(max(manifest_df.count(), 1), MAX_PARTITIONS)
    )
    return batches.map_batches(partitioned_df, _stored_documents, DOCUMENT_SCHEMA)


def _task_count(docs_df: DataFrame, bytes_per_task: int) -> int:
    """Return a multiple of the core count: tasks are long, so a partial wave leaves cores idle."""
    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + batches.ROW_BYTES
    )
    num_waves = round(
        (docs_df.agg(F.sum(row_bytes)).first()[0] or 0) / bytes_per_task / num_cores
    )
    return min(max(num_waves, 1) * num_cores, MAX_PARTITIONS)


def _encode_documents(
    record_batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_token_id: int
) -> Iterator[Documents]:
    for batch in batches.split_batches(record_batches, ENCODER_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ends = offsets[1:] + np.arange(1, len(offsets))
        yield Documents(
            batch["doc_id"], np.insert(ids, offsets[1:], eos_token_id), ends
        )


def _split_by_file(
    chunks: Iterable[Documents], tokens_per_file: int
) -> Iterator[tuple[int, Documents]]:
    """Yield (file index, documents), splitting at a document boundary when a file is full."""
    file_index = 0
    remaining_capacity = tokens_per_file
    for chunk in chunks:
        while len(chunk.ids) >= remaining_capacity:
            head, chunk = chunk.split(
                chunk.ends[np.searchsorted(chunk.ends, remaining_capacity)]
            )
            yield file_index, head
            file_index = file_index + 1
            remaining_capacity = tokens_per_file
        if len(chunk.ids):
            yield file_index, chunk
            remaining_capacity -= len(chunk.ids)


def _stored_documents(uris: pa.Array, starts: pa.Array) -> Iterator[tuple]:
    for uri, start in zip(uris.to_pylist(), starts.to_pylist()):
        for doc_ids, ids, ends in read_file(uri):
            offsets = np.concatenate([[0], ends])
            packed_ids = to_binary_array(ids.astype("<u4"), offsets * 4)
            yield doc_ids, start + offsets[:-1], np.diff(offsets), packed_ids
            start += len(ids)
