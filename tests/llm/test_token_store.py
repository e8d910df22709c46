"""Tests that token ids round-trip losslessly through Arrow files."""

import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.errors import InputError
from larder.llm import jobs, token_store
from larder.llm.encoding import SEPARATOR, Encoder, read_tokenizer
from larder.llm.sequence_files import SequenceFile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_texts,
)
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    *"aZΣς'\"1.é\u0301\u0338<İ \n\t\v\x1c\x85\xa0\u2003🙂\0",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(jobs.TOKENIZER_FILE)


def reference_token_ids(tokenizer_json: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization_regardless_of_cache_state(name):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    texts += [f"a {SEPARATOR} b{SEPARATOR} {SEPARATOR * 2}c"] * 400
    encoder = Encoder(read_tokenizer(name), max_words=1500)
    actual = []
    for start in range(0, len(texts), 200):
        ids, offsets = encoder.encode(pa.array(texts[start : start + 200], pa.string()))
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(read_tokenizer(name), texts)
    assert encoder.by_words == (name == jobs.TOKENIZER_FILE)


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_documents_round_trip_in_order_across_batches_and_files(
    spark, tmp_path, definition, end_id
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        'say ""! ' * 9,
        "1 " * 2_200_000,
        *(make_random_text(rng, 40) for _ in range(60)),
    ]
    pairs = [*enumerate(texts, -5), (99, "twice"), (99, "twice"), (None, "no id")]
    store_dir = str(tmp_path / "token store")
    docs_df = documents(spark, pairs[::-1])
    files = token_store.write(
        docs_df, store_dir, definition, end_id, [], 100, 700
    ).collect()

    # Simulate an orphan file left behind by a lost task.
    first_file = Path(files[0].file.removeprefix("file:"))
    shutil.copy(first_file, first_file.with_name("0000000-00000-lost.arrows"))

    rows = token_store.read_documents(spark, store_dir).orderBy("start").collect()
    expected = [
        [*ids, end_id]
        for ids in reference_token_ids(definition, [text for _, text in pairs])
    ]
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in pairs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [*map(len, expected)]
    ).tolist()
    assert len(files) > 10 and sum(file.n_documents for file in files) == len(pairs)


def test_sequences_and_masks_are_views_of_memory_mapped_file(
    spark, tmp_path, definition
):
    docs_df = documents(spark, ["a b c d e", "f g h"])
    files_df = token_store.write(
        docs_df, str(tmp_path), definition, 1, [F.desc("doc_id")], 4
    )
    stored_df = token_store.read_documents(spark, str(tmp_path))
    assert to_multiset(stored_df["doc_id", "start"]) == to_multiset([(1, 0), (0, 4)])
    last_file = files_df.orderBy(F.desc("start")).first().file

    allocated_bytes = pa.total_allocated_bytes()
    sequences = SequenceFile(last_file)
    last_sequence = sequences[len(sequences) - 1]
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert sequences.table.schema.field("input_ids").type == pa.list_(pa.uint16(), 4)
    assert last_sequence["input_ids"].to_numpy().tolist() == [
        *reference_token_ids(definition, ["e"])[0],
        1,
        0,
        0,
    ]
    assert last_sequence["attention_mask"].tolist() == [True, True, False, False]
    assert last_sequence["end_mask"].tolist() == [False, True, False, False]
    assert last_sequence["doc_ids"].tolist() == [0]


def test_empty_input_creates_empty_store_that_rejects_overwrite(
    spark, tmp_path, definition
):
    assert token_store.write(
        documents(spark, []), str(tmp_path), definition, 1
    ).isEmpty()
    assert token_store.read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="already holds"):
        token_store.write(documents(spark, ["more"]), str(tmp_path), definition, 1)
    assert not list(tmp_path.rglob("*.arrows"))


def test_long_documents_are_partitioned_by_byte_size(spark, tmp_path, definition):
    n_tasks = spark.sparkContext.defaultParallelism * 2
    long_docs_df = documents(spark, ["word " * 20_000] * n_tasks)
    files_df = token_store.write(
        long_docs_df, str(tmp_path), definition, 1, bytes_per_task=101_000
    )
    assert to_multiset(files_df["n_documents", "n_tokens"]) == {(1, 20_001): n_tasks}


def test_token_index_matches_reference_on_sample_data(spark, sample_tables, definition):
    texts = read_sample_texts(sample_tables)
    expected = []
    start = 0
    for doc_id, ids in zip(
        texts, reference_token_ids(definition, list(texts.values()))
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert to_multiset(jobs.token_index(spark, sample_tables)) == to_multiset(expected)
