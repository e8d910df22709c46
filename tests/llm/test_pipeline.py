"""Tests for the corpus pipeline stages using known toxic, duplicate and contaminated documents."""

import random

import pytest

import corpus_pipeline
from larder.llm import token_store
from larder.sources.parquet import source_path
from larder.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    mutate_text,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame

TOXIC = set(range(0, 200, 8))
COPIES = {300, 301, 303}
LEAKED = {304}


def write_corpus(spark, data_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, docs)),
        "labels": frame(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": frame(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(source_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    question = make_random_text(rng, 15)
    # "zurx" is a placeholder for a toxic word.
    texts = {
        doc_id: make_random_text(rng, 120) + " zurx" * (doc_id in TOXIC)
        for doc_id in range(200)
    }
    nontoxic_text = texts[8].removesuffix(" zurx")
    injected_texts = [
        texts[1],
        mutate_text(rng, texts[2], 1),
        nontoxic_text,
        nontoxic_text,
        f"{make_random_text(rng, 50)} {question}",
    ]
    texts |= dict(enumerate(injected_texts, 300)) | dict(
        enumerate(EDGE_CASE_TEXTS, 400)
    )
    docs = [
        (doc_id, text, None, "web" if doc_id % 5 else None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, doc_id % 3 or None, int(doc_id in TOXIC)) for doc_id in range(150)
    ] + [(151, 0, None)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, question)]
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Return the input documents followed by the output of each stage."""
    tables = [spark.read.parquet(source_path(corpus, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], corpus)))
    return tables


@pytest.mark.parametrize(("stage", "planted"), list(enumerate([TOXIC, COPIES, LEAKED])))
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(
    outputs, stage, planted
):
    input_df, output_df = outputs[stage : stage + 2]
    assert output_df.columns == input_df.columns
    assert to_multiset(output_df) == to_multiset(
        row for row in input_df.collect() if row.doc_id not in planted
    )
    assert input_df.count() - output_df.count() == len(planted)


def test_mixture_upsamples_small_source_and_is_fully_stored(outputs):
    clean_df, mixture_df, index_df = outputs[-3:]
    assert set(to_multiset(mixture_df)) < set(to_multiset(clean_df))
    assert (
        mixture_df.where("source IS NULL").count()
        > 1.5 * clean_df.where("source IS NULL").count()
    )
    assert to_multiset(index_df.select("doc_id")) == to_multiset(
        mixture_df.select("doc_id")
    )


def test_run_matches_staged_output_and_writes_token_store_to_given_path(
    spark, corpus, outputs, tmp_path
):
    index_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert to_multiset(index_df) == to_multiset(outputs[-1])
    assert token_store.read_documents(spark, str(tmp_path)).count() == index_df.count()


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
