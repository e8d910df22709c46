"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from larder.errors import InputError
from larder.llm import arrays, batches

ENCODED_BYTES_PER_CALL = 2**16
MAX_CACHED_WORDS = 2_000_000

# Uncached words are joined with a rare separator to amortize the library's per-text overhead.
WORDS_PER_TEXT = 256
SEPARATOR = "\x01"

ID_LIST_TYPE = pa.list_(pa.uint32())
WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": ID_LIST_TYPE})

# Normalizers that treat words independently, and pre-tokenizers that split on and drop whitespace.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "StripAccents"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer JSON file from `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts within one task, without special tokens, truncation or padding.

    If the tokenizer is known to treat words independently, token ids are cached per word. The
    output is identical, and most encoding work is avoided because most words are repeats.
    """

    def __init__(self, tokenizer_json: str, max_words: int = MAX_CACHED_WORDS):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_words = _supports_word_cache(json.loads(tokenizer_json))
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._separator = self._tokenizer.encode(
            SEPARATOR, add_special_tokens=False
        ).ids
        self._max_words = max_words
        self._known = WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        if not self.by_words:
            ids, offsets = batches.flatten_list_array(
                self._encode_each(texts.fill_null(""))
            )
            return ids.to_numpy(), offsets
        words, word_offsets = batches.flatten_list_array(
            pc.ascii_split_whitespace(texts)
        )
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, caching misses as a new chunk to avoid copying."""
        if self._known.num_rows > self._max_words:
            self._known = WORD_CACHE_SCHEMA.empty_table()
        word_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(word_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))

        new_words = words.filter(take_indices < 0)
        starts = range(0, len(new_words), WORDS_PER_TEXT)
        chunks = (
            self._encode_together(new_words[start : start + WORDS_PER_TEXT])
            for start in starts
        )
        new_ids = pa.concat_arrays([pa.array([], ID_LIST_TYPE), *chunks])
        take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(new_words))
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], WORD_CACHE_SCHEMA)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(take_indices)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one text; fall back to `_encode_each` if the separator is ambiguous."""
        text = f" {SEPARATOR} ".join([*words.to_numpy(zero_copy_only=False), ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(ends) != len(words):
            return self._encode_each(words)
        return batches.to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], ID_LIST_TYPE)]
        for row_slice in arrays.iter_slices(
            pc.binary_length(texts).to_numpy(), ENCODED_BYTES_PER_CALL
        ):
            text_batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


def _supports_word_cache(config: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return (
            config[name].get(sequence_key, [config[name]]) if config.get(name) else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and first_step in WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
