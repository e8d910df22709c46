"""Convert text batches to flat byte buffers and word spans. Null texts are treated as empty."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm import arrays

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase ASCII letters and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def to_byte_buffer(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by `terminator`, and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        empty, separator = (pa.scalar(value, texts.type) for value in (b"", terminator))
        texts = pc.binary_join_element_wise(texts, empty, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    data = np.ascontiguousarray(matrix).reshape(-1).view(np.uint8)
    return to_binary_array(
        data, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `matrix_to_binary`. Requires at least one row."""
    return to_byte_buffer(rows)[0].view(dtype).reshape(len(rows), -1)


class WordSpans(NamedTuple):
    """Word positions in the normalized byte buffer of a text batch."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    """The index of each text's first word."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_spans(self.data, self.starts, self.sizes)


def split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Normalize texts and split them into words.

    Pass `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`; both preserve byte offsets.
    """
    data, text_starts = to_byte_buffer(texts, b" ")
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(normalized != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return WordSpans(
        normalized,
        text_starts,
        starts,
        ends - starts,
        np.searchsorted(starts, text_starts),
    )
