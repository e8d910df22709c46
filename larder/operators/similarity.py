"""Match each set to another with Jaccard similarity of at least 0.5, using MinHash LSH.

Exact duplicates are matched to each other, and only one representative enters the search. MinHash
banding then hashes similar sets to the same bucket. Popular items also fill some buckets with
unrelated sets, increasingly so as the data grows. Such oversized buckets skip all-pairs comparison:
their sets are compared with one anchor set, which resolves any cluster of near-duplicates, and the
bucket is then split by further hashes. Buckets still oversized after three splits are compared
exhaustively, in tiles.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import skew_join
from larder.operators.pruning import build_bloom_filter
from larder.operators.reshape import union_all
from larder.storage.scratch import Scratch, materialize

MIN_SIMILARITY = 0.5

# Sets with similarity 0.5 collide in at least one of 42 bands of 3 hashes with probability 99.6%.
# A pair survives three bucket splits with probability 52%, so even if every bucket stays oversized,
# recall is about 92% for such pairs, and higher for more similar ones.
NUM_HASHES = 128
BAND_SIZE = 3
MAX_BUCKET_SIZE = 300
MAX_SPLITS = 3
MEMBERS_PER_TILE = 10_000
QUERIES_PER_TILE = 300

# The sketch holds the two lowest bits of every hash (b-bit MinHash). At similarity 0.5, sketches
# differ in 48 hashes on average, and in more than 67 for one pair in 4,000.
SKETCH_BITS = 2
MAX_SKETCH_DISTANCE = 67
SKETCH_COLUMNS = [
    [f"sketch_{word_index}_{bit}" for bit in range(SKETCH_BITS)]
    for word_index in range(NUM_HASHES // 64)
]


def similar_sets(
    members_df: DataFrame, min_size: int, crowded_above: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (group, partner, shared, similarity) for each group matched to a similar one.

    `members_df` holds (group, item) rows; groups with fewer than `min_size` distinct items are
    excluded. The search can miss matches, but the reported Jaccard similarity is exact.
    """
    with Scratch(members_df.sparkSession, "similar-sets") as scratch:
        item_lists_df = scratch.write(
            _collect_item_lists(scratch.write(members_df), scratch)
        )
        groups_df = scratch.write(
            _find_exact_duplicates(_members(item_lists_df), min_size)
        )
        duplicates_df = groups_df.dropna(subset="twin").select(
            "group", "twin", F.col("size") * 2
        )
        distinct_sets_df = groups_df.where(
            F.col("twin").isNull() | (F.col("group") < F.col("twin"))
        )
        signatures_df = scratch.write(
            _compute_signatures(_members(item_lists_df.join(distinct_sets_df, "group")))
        )
        bucketed_df = scratch.write(_find_bucket_collisions(signatures_df))
        match_dfs = []
        for num_splits in range(MAX_SPLITS + 1):
            oversized_df, metrics = scratch.write_measured(
                _find_oversized_buckets(bucketed_df, crowded_above), n=F.count("*")
            )
            if num_splits < MAX_SPLITS:
                candidates_df = _candidates(
                    bucketed_df,
                    _mates_or_anchors(bucketed_df, oversized_df, signatures_df),
                )
            else:
                candidates_df = _candidates(
                    *_tile_oversized_buckets(bucketed_df, oversized_df)
                )
            candidates_df = scratch.write(
                candidates_df if num_splits else candidates_df.union(duplicates_df)
            )
            match_dfs.append(
                scratch.write(_select_best_matches(candidates_df, item_lists_df))
            )
            if num_splits == MAX_SPLITS or not metrics["n"]:
                break
            to_split_df = bucketed_df.join(oversized_df, "bucket", "left_semi")
            bucketed_df = scratch.write(
                _split_buckets(to_split_df, signatures_df, match_dfs[-1])
            )
        return materialize(union_all(match_dfs))


def _collect_item_lists(members_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Collect distinct items into one (group, items) row per group, or several for large groups."""
    tile_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.count("*") / MEMBERS_PER_TILE).alias("tiles")
    )
    return (
        members_df.join(
            scratch.write(tile_counts_df.where("tiles > 1")), "group", "left"
        )
        .withColumn("tile", F.pmod(F.xxhash64("item"), F.col("tiles")))
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(F.collect_set("item").alias("items"))
        .drop("tile")
    )


def _members(item_lists_df: DataFrame) -> DataFrame:
    return item_lists_df.withColumn("item", F.explode("items")).drop("items")


def _find_exact_duplicates(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return (group, size, twin) for groups with at least `min_size` items.

    The twin column identifies another group with the same items, if any. Duplicates all point to
    the lowest group ID among them, which in turn points to the highest.
    """
    groups_df = (
        members_df.groupBy("group")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("item")).alias("checksum")
        )
        .where(F.col("size") >= min_size)
    )
    id_bounds_df = groups_df.groupBy("size", "checksum").agg(
        F.min("group").alias("smallest"), F.max("group").alias("largest")
    )
    duplicates_df = id_bounds_df.where(F.col("smallest") != F.col("largest"))
    duplicate_id = F.coalesce(F.nullif("smallest", "group"), "largest").alias("twin")
    return skew_join(groups_df, duplicates_df, ["size", "checksum"], "left").select(
        "group", "size", duplicate_id
    )


def _compute_signatures(members_df: DataFrame) -> DataFrame:
    """Return each group's size, MinHash signature and sketch, and whether it is still unmatched.

    A partial signature is far wider than an input row, so a group's rows should be co-located.
    Otherwise every partition shuffles a partial signature for every group.
    """
    minhash_sql = ", ".join(f"min(hash(code, {seed}))" for seed in range(NUM_HASHES))
    signatures_df = (
        members_df.withColumn("code", F.xxhash64("item"))
        .groupBy("group", "size", F.col("twin").isNull().alias("seeking"))
        .agg(F.expr(f"array({minhash_sql})").alias("hashes"))
    )
    sketch_cols = {
        name: F.expr(
            f"aggregate(slice(hashes, {64 * word_index + 1}, 64), 0L,"
            f" (bits, value) -> shiftleft(bits, 1) | bit_get(value, {bit}))"
        )
        for word_index, names in enumerate(SKETCH_COLUMNS)
        for bit, name in enumerate(names)
    }
    return signatures_df.withColumns(sketch_cols)


def _find_bucket_collisions(signatures_df: DataFrame) -> DataFrame:
    """Assign groups to one LSH bucket per band, dropping singleton buckets (the majority)."""
    band_starts = F.sequence(
        F.lit(1), F.lit(NUM_HASHES - BAND_SIZE + 1), F.lit(BAND_SIZE)
    )
    bucket = F.xxhash64("start", F.slice("hashes", F.col("start"), BAND_SIZE))
    bands_df = signatures_df.withColumn("start", F.explode(band_starts))
    bucketed_df = bands_df.select("group", bucket.alias("bucket"))
    collisions_df = bucketed_df.groupBy("bucket").count().where("count > 1")
    return skew_join(bucketed_df, collisions_df, "bucket", "left_semi").join(
        signatures_df.drop("hashes"), "group"
    )


def _find_oversized_buckets(placed: DataFrame, crowded_above: int) -> DataFrame:
    """Return buckets with too many unmatched groups, each with a random one as its anchor."""
    anchor = F.min_by("group", F.xxhash64("group", "bucket")).alias("group")
    unmatched_counts_df = (
        placed.where("seeking")
        .groupBy("bucket")
        .agg(anchor, F.count("*").alias("seekers"))
    )
    return unmatched_counts_df.where(F.col("seekers") > crowded_above)


def _mates_or_anchors(
    placed: DataFrame, oversized_df: DataFrame, signatures_df: DataFrame
) -> DataFrame:
    """All groups of the small buckets, and of a crowded one only its anchor."""
    anchors_df = oversized_df.drop("seekers").join(
        signatures_df.drop("hashes"), "group"
    )
    return placed.join(oversized_df, "bucket", "left_anti").unionByName(anchors_df)


def _tile_oversized_buckets(
    placed: DataFrame, oversized_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt oversized buckets: hash query groups to tiles and replicate the bucket to each tile."""
    num_tiles = F.coalesce(F.ceil(F.col("seekers") / QUERIES_PER_TILE), F.lit(1))
    with_counts_df = placed.join(oversized_df.drop("group"), "bucket", "left")
    return tuple(
        with_counts_df.withColumn("tile", salt).withColumn(
            "bucket", F.xxhash64("bucket", "tile")
        )
        for salt in (
            F.pmod(F.xxhash64("group"), num_tiles),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)),
        )
    )


def _candidates(placed: DataFrame, offered: DataFrame) -> DataFrame:
    """Pair unmatched groups with same-bucket groups in `offered` of similar size and sketch."""
    size_cols = ("own.size", "other.size")
    join_condition = (
        (F.col("own.bucket") == F.col("other.bucket"))
        & (_sketch_distance() <= MAX_SKETCH_DISTANCE)
        & (F.least(*size_cols) >= F.greatest(*size_cols) * MIN_SIMILARITY)
        & (F.col("own.group") != F.col("other.group"))
    )
    return (
        placed.where("seeking")
        .alias("own")
        .join(offered.alias("other").hint("merge"), join_condition)
        .select(
            "own.group",
            F.col("other.group").alias("partner"),
            (F.col("own.size") + F.col("other.size")).alias("sizes"),
        )
        .distinct()
    )


def _sketch_distance() -> Column:
    def xor_sketches(name: str) -> Column:
        return F.col(f"own.{name}").bitwiseXOR(F.col(f"other.{name}"))

    diff_masks = (
        reduce(lambda a, b: a.bitwiseOR(b), map(xor_sketches, names))
        for names in SKETCH_COLUMNS
    )
    return reduce(add, map(F.bit_count, diff_masks))


def _select_best_matches(
    candidates_df: DataFrame, item_lists_df: DataFrame
) -> DataFrame:
    """Return each group's best candidate by exact Jaccard similarity, if it meets the threshold."""
    similarity = F.count("*") / (F.col("sizes") - F.count("*"))
    partners_df = candidates_df.select("partner").distinct()
    partner_lists_df = item_lists_df.withColumnRenamed("group", "partner").where(
        build_bloom_filter(candidates_df, "partner")
    )
    partner_items_df = _members(skew_join(partner_lists_df, partners_df, "partner"))
    return (
        _members(
            candidates_df.join(
                item_lists_df.where(build_bloom_filter(candidates_df, "group")), "group"
            )
        )
        .join(partner_items_df, ["partner", "item"])
        .groupBy("group", "partner", "sizes")
        .agg(F.count("*").alias("shared"), similarity.alias("similarity"))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("group")
        .agg(F.max(F.struct("similarity", "shared", "partner")).alias("best"))
        .select("group", "best.partner", "best.shared", "best.similarity")
    )


def _split_buckets(
    bucketed_df: DataFrame, signatures_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Split buckets by one more hash, in two branches, as a hash separates half of similar pairs."""
    branch_hash = F.xxhash64("bucket", "branch")
    next_hash = F.get("hashes", F.pmod(branch_hash, F.lit(NUM_HASHES)).cast("int"))
    is_unmatched = F.col("seeking") & F.col("partner").isNull()
    return (
        bucketed_df.join(signatures_df.select("group", "hashes"), "group")
        .join(matches_df, "group", "left")
        .withColumn("branch", F.explode(F.lit([0, 1])))
        .withColumns(
            {"bucket": F.xxhash64(branch_hash, next_hash), "seeking": is_unmatched}
        )
        .select(*bucketed_df.columns)
    )
