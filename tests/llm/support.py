"""Synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.parquet import source_path
from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "?!",
    "nul\0byte",
    "ÄÖÜ ß İ 漢字 🙂",
    "a" * 300,
]

# Column names the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMNS = """key document row scan score spans label size bucket block blocks ticket n_tokens epoch
    position weight start kept found lone string rule verdict host gram low grade""".split()


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build documents with conflicting columns from texts (ids from 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, [(*pair, "en", "web") for pair in pairs])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(source_path(data_dir, table_name)).to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str]:
    rows = read_sample_rows(data_dir, "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


def make_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_split_words(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_contamination(
    text: str | None, items: list[tuple], window: int = 10
) -> tuple[int, set, list]:
    """Return the word count, the matched word indices and the matched benchmark item ids."""
    words = [word[0] for word in reference_split_words(text)]
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_words = [word[0] for word in reference_split_words(item_text)]
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            ids_by_ngram[tuple(item_words[start : start + window])].add(item_id)
    hit_indices, matched_ids = set(), set()
    for size in set(map(len, ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                hit_indices |= set(range(start, start + size))
                matched_ids |= ids
    return (
        len(words),
        hit_indices,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def reference_remove_repeats(texts: list, min_bytes: int) -> list[tuple[bytes, list]]:
    """Return the retained bytes and the removed spans for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (retained_bytes, [run.span() for run in re.finditer(b"x+", duplicate_mask)])
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def reference_near_duplicates(texts: dict, shingle_size: int) -> set[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) tuples by comparing all document pairs."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 180 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return {
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
