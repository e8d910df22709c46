"""Read and write files of packed training sequences in the Arrow IPC stream format.

Documents are concatenated and split into fixed-length sequences. Each row is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a large vocabulary
    attention_mask  fixed-size list of bool; false only for the padding at the end of a file
    end_mask        fixed-size list of bool; true for the last token of a document
    doc_ids         list of int64: the documents that end in this sequence

The masks are needed because the end-of-document and padding ids may also be ordinary tokens.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from larder.llm import batches

TOKENS_PER_BATCH = 2**20


class Documents(NamedTuple):
    """The concatenated token ids of consecutive documents, with each document's end offset."""

    doc_ids: pa.Array
    ids: np.ndarray
    ends: np.ndarray

    def split(self, offset: int) -> tuple["Documents", "Documents"]:
        """Split after `offset` tokens. Each doc_id goes to the part in which its document ends."""
        doc_index = int(np.searchsorted(self.ends, offset, "right"))
        return (
            Documents(
                self.doc_ids[:doc_index], self.ids[:offset], self.ends[:doc_index]
            ),
            Documents(
                self.doc_ids[doc_index:],
                self.ids[offset:],
                self.ends[doc_index:] - offset,
            ),
        )


def write_file(
    uri: str, chunks: Iterable[Documents], seq_len: int, dtype: type
) -> tuple[int, int]:
    """Write documents as sequences of `seq_len` tokens; return the document and token counts."""
    batch_tokens = max(TOKENS_PER_BATCH // seq_len, 1) * seq_len
    buffer = Documents(
        pa.array([], pa.int64()), np.zeros(0, dtype), np.zeros(0, np.int64)
    )
    schema = _pack_sequences(buffer, seq_len).schema
    document_count = token_count = 0
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path.rsplit("/", 1)[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for chunk in chunks:
            document_count += len(chunk.ends)
            token_count += len(chunk.ids)
            buffer = Documents(
                pa.concat_arrays([buffer.doc_ids, chunk.doc_ids]),
                np.concatenate([buffer.ids, chunk.ids.astype(dtype)]),
                np.concatenate([buffer.ends, chunk.ends + len(buffer.ids)]),
            )
            while len(buffer.ids) >= batch_tokens:
                full_batch, buffer = buffer.split(batch_tokens)
                writer.write_batch(_pack_sequences(full_batch, seq_len))
        if len(buffer.ids):
            writer.write_batch(_pack_sequences(buffer, seq_len))
    return document_count, token_count


def read_file(uri: str) -> Iterator[Documents]:
    """Yield the documents in a file in order, one batch at a time."""
    filesystem, path = _resolve_uri(uri)
    pending_ids = []
    with filesystem.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids = batch["input_ids"].flatten().to_numpy()
            ends = (
                np.flatnonzero(
                    batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
                )
                + 1
            )
            if len(ends):
                complete_ids = np.concatenate([*pending_ids, ids[: ends[-1]]])
                yield Documents(
                    batch["doc_ids"].flatten(),
                    complete_ids,
                    ends + len(complete_ids) - ends[-1],
                )
                pending_ids, ids = [], ids[ends[-1] :]
            pending_ids.append(ids)


class SequenceFile:
    """Random-access reader for a sequence file on a local or mounted disk, for training loops.

    The file is memory-mapped, so opening it reads only the batch headers.
    """

    def __init__(self, uri: str):
        self.table = pa.ipc.open_stream(pa.memory_map(_resolve_uri(uri)[1])).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence as zero-copy views of the file."""
        return {
            name: self.table[name][number].values for name in self.table.column_names
        }


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and path. Hadoop formats local URIs as file:/path, without escaping."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _pack_sequences(documents: Documents, seq_len: int) -> pa.RecordBatch:
    ids = np.pad(documents.ids, (0, -len(documents.ids) % seq_len))
    attention_mask, end_mask = np.zeros((2, len(ids)), bool)
    attention_mask[: len(documents.ids)] = True
    end_mask[documents.ends - 1] = True
    flat_columns = {
        "input_ids": ids,
        "attention_mask": attention_mask,
        "end_mask": end_mask,
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
        for name, values in flat_columns.items()
    }
    offsets = np.searchsorted(
        documents.ends, np.arange(0, len(ids) + 1, seq_len), "right"
    )
    return pa.record_batch(
        {**columns, "doc_ids": batches.to_list_array(documents.doc_ids, offsets)}
    )
