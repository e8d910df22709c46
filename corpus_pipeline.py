"""From raw documents to token sequences for training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Filters out toxic, near-duplicate and benchmark-contaminated documents, rebalances the sources, and
writes the tokenized sample as Arrow files. Each stage's output is checkpointed to Parquet, so
losing an executor only requires recomputing its partitions of the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from larder.llm import jobs
from larder.llm.corpus import read_table, workspace
from larder.session import build_session, configure_shuffle_partitions
from larder.sources.parquet import source_path
from larder.storage import scratch

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_contaminated),
    ("mixing", jobs.mix_sources),
    ("token_output", jobs.write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the token store index.

    The token store is written to `output_dir`, which must be a new directory, or to a scratch
    directory by default.
    """
    *filter_stages, (_, write_tokens) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "pipeline") as checkpoints:
        for _, stage in filter_stages:
            docs = checkpoints.write(stage(spark, docs, sf_dir))
        return scratch.materialize(write_tokens(spark, docs, sf_dir, output_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the token store")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        configure_shuffle_partitions(spark, source_path(args.data_dir, "documents"))
        try:
            index = run(spark, args.data_dir, args.output_dir)
            index.write.parquet(f"{args.output_dir}/index")
        finally:
            scratch.cleanup(spark)


if __name__ == "__main__":
    main()
