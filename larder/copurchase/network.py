"""Co-purchase graph: nodes are products and edges are weighted by basket co-occurrence count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.copurchase.baskets import Baskets
from larder.operators import graph

STOCKING_MIN_COOCCURRENCES = 3
STOCKING_MIN_JACCARD_PERCENT = 4
COMMUNITY_MIN_LIFT = 2


def find_stocking_groups(baskets: Baskets) -> DataFrame:
    """Assign each sold product to its connected component in the graph of strong edges.

    An edge is strong if the two products' basket sets have a Jaccard similarity of at least 4%.
    """
    union_size = F.col("orders_a") + F.col("orders_b") - F.col("together")
    strong_pairs = baskets.pairs(STOCKING_MIN_COOCCURRENCES).where(
        F.col("together") * 100 >= union_size * STOCKING_MIN_JACCARD_PERCENT
    )
    nodes = baskets.products.select(F.col("item").alias("node"))
    return nodes.join(
        graph.connected_components(_edges(strong_pairs)), "node", "left"
    ).select(
        F.col("node").alias("product_id"),
        F.coalesce("label", "node").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def compute_centrality(baskets: Baskets) -> DataFrame:
    """Compute PageRank for every product with an edge; the most central products score highest."""
    return graph.page_rank(_edges(baskets.pairs())).toDF(
        "product_id", "link_count", "score"
    )


def detect_communities(baskets: Baskets) -> DataFrame:
    """Detect communities in the graph of product pairs with a lift of at least 2."""
    high_lift_pairs = baskets.affinity().where(F.col("lift") >= COMMUNITY_MIN_LIFT)
    return (
        graph.communities(_edges(high_lift_pairs))
        .drop("size")
        .toDF("product_id", "community_id")
    )


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("product_a", "product_b", "together").toDF(
        "left", "right", "weight"
    )
