"""Jobs that run the text operators with production settings on a corpus directory.

The directory contains the tables documents (doc_id, text, lang, source), labels (doc_id, quality,
toxic), benchmark (item_id, text) and pages (page_id, url). Reports take (spark, data_dir) and
return one row per input row. Stages take (spark, docs, data_dir) and can be chained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    decontamination,
    languages,
    mixing,
    near_duplicates,
    repeats,
    token_store,
    toxicity,
    urls,
)
from larder.llm.corpus import read_table
from larder.llm.encoding import read_tokenizer
from larder.llm.minhash import MinHash
from larder.storage.scratch import new_scratch_path

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

FOLDS, HELD_OUT_FOLD = 4, 2


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity and whether it is classified as toxic."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_documents(docs, _train_toxicity_model(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word count, matched items and first offset."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.get("spans", 0)["start"].alias("first_hit_char"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals from deduplicating 100-byte substrings, keeping the first."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    prediction = languages.train_model(docs.where(~held_out)).predict(F.col("text"))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(docs, MinHash(shingle_words=2))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages")
    return urls.classify_urls(
        pages, URL_RULES, urls.fit(urls.apply_rules(pages, URL_RULES))
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token sequences and return an index of their offsets."""
    return write_tokens(spark, read_table(spark, data_dir, "documents"), data_dir)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents sampled in each epoch after rebalancing the sources."""
    sampled = mixing.sample_mixture(read_table(spark, data_dir, "documents"))
    return sampled.select("document.doc_id", "document.source", *sampled.columns[1:])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: drop rows classified as toxic by a model trained on the corpus's labelled documents.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and columns are
    unchanged.
    """
    return toxicity.filter_toxic(docs, _train_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: keep the first row of each group that shares 80% of its five-word shingles.

    All null and empty texts are kept, other identical rows are deduplicated, and columns are
    unchanged.
    """
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: drop rows that contain a passage from the corpus's benchmark table.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and columns are
    unchanged.
    """
    return decontamination.remove_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: resample rows with `mixing.sample_mixture`, leaving columns unchanged.

    Large sources are downsampled and small ones upsampled to match the original total token count.
    """
    return mixing.sample_mixture(docs).select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stage: write all rows with `token_store.write` and read an index back from the files.

    Returns doc_id, start, n_tokens and ids_crc32. Uses a scratch path if `folder` is not given.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    token_store.write(docs, folder, read_tokenizer(TOKENIZER_FILE), EOS_TOKEN_ID)
    stored_docs = token_store.read_documents(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on three severity grades: non-toxic (0), toxic (1), and toxic with low quality (2)."""
    is_toxic = F.col("toxic") > 0
    is_low_quality = F.col("quality").eqNullSafe(0)
    grade = (
        F.when(is_toxic & is_low_quality, 2)
        .otherwise(is_toxic.cast("int"))
        .alias("grade")
    )
    grades = read_table(spark, data_dir, "labels").select("doc_id", grade)
    return toxicity.fit(read_table(spark, data_dir, "documents"), grades)
