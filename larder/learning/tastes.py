"""Cluster customers by department mix and find lookalikes by product overlap."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.layers import star
from larder.operators.similarity import similar_sets
from larder.storage.scratch import materialize

NUM_CLUSTERS = 8
LOOKALIKE_MIN_PRODUCTS = 10


def cluster_customers(
    fact: DataFrame,
    products: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with k-means on each department's share of their order lines."""
    profiles = materialize(_build_customer_profiles(fact, products))
    if profiles.isEmpty():
        return profiles.select("user_id", "line_count", F.lit(0).alias("cluster_id"))
    features_df = profiles.withColumn("features", array_to_vector("shares"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).select("user_id", "line_count", "cluster_id")


def find_lookalikes(
    fact: DataFrame, min_products: int = LOOKALIKE_MIN_PRODUCTS
) -> DataFrame:
    """Match customers whose purchased product sets have a Jaccard similarity of at least 0.5."""
    customer_products = fact.select(
        F.col("user_id").alias("group"), F.col("product_id").alias("item")
    )
    matches = similar_sets(customer_products, min_products)
    return matches.toDF("user_id", "similar_user_id", "shared_products", "similarity")


def _build_customer_profiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's line_count and department shares, ordered by department name."""
    product_departments = materialize(star.get_product_departments(products))
    departments = product_departments.select("department_name").distinct().collect()
    department_names = F.lit(sorted(row.department_name for row in departments)).cast(
        "array<string>"
    )
    department_index = F.array_position(department_names, F.col("department_name")) - 1
    shares = [
        F.expr(f"sum(if(place = {index}, copies, 0)) / sum(copies)")
        for index in range(len(departments))
    ]
    return (
        fact.join(
            product_departments.withColumn("place", department_index), "product_id"
        )
        .groupBy("user_id")
        .agg(F.sum("copies"), F.array(*shares).cast("array<double>"))
        .toDF("user_id", "line_count", "shares")
    )
