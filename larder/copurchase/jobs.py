"""Co-purchase analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from larder.copurchase import network
from larder.copurchase.baskets import Baskets
from larder.layers.tables import Tables
from larder.storage.warehouse import Warehouse


def product_pair_affinity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List product pairs in five or more baskets, with confidence and lift, for cross-selling."""
    return Baskets.of(Tables(spark, data_dir, warehouse).fact).affinity()


def frequent_product_sets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find frequent itemsets for bundling, with support of at least 0.1% and ten baskets."""
    return Baskets.of(Tables(spark, data_dir, warehouse).fact).bundles()


def copurchase_groups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group products into connected components of strong co-purchase edges, for joint stocking."""
    return network.find_stocking_groups(
        Baskets.of(Tables(spark, data_dir, warehouse).fact_keys())
    )


def copurchase_rank(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return network.compute_centrality(
        Baskets.of(Tables(spark, data_dir, warehouse).fact_keys())
    )


def copurchase_communities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect communities of products bought together more often than expected by chance."""
    return network.detect_communities(
        Baskets.of(Tables(spark, data_dir, warehouse).fact_keys())
    )
