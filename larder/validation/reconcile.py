"""Reconcile the computed KPIs against independently derived values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.layers import kpis, star

TOLERANCE = 0.05


def compare_with_sheet(
    metrics: DataFrame, sheet_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare each (metric, value) with a spreadsheet and label it match, mismatch or missing.

    `tolerance` is a fraction of the computed value. Names must match exactly, so a misspelled metric
    shows up as missing on both sides. A metric entered with two different values produces two rows.
    """
    sheet_metrics = (
        sheet_df.where(F.col("metric").isNotNull())
        .select("metric", "sheet_value")
        .distinct()
    )
    computed_value = F.col("value")
    diff = computed_value - F.col("sheet_value")
    status = (
        F.when(diff.isNull(), "missing")
        .when(F.abs(diff) <= F.abs(computed_value) * tolerance, "match")
        .otherwise("mismatch")
    )
    return metrics.join(sheet_metrics, "metric", "full").select(
        "metric",
        computed_value.alias("computed_value"),
        "sheet_value",
        diff.alias("diff"),
        status.alias("status"),
    )


def compute_sample_metrics(sample_df: DataFrame) -> DataFrame:
    """Compute the average and percentage KPIs using only the exported order lines."""
    orders = sample_df.select(
        "user_id", "order_id", "days_since_prior_order"
    ).distinct()
    customers = sample_df.groupBy("user_id").agg(kpis.total_orders())
    return kpis.compute_headline_kpis(
        star.add_line_totals(sample_df), orders, customers, with_totals=False
    )


def compare_with_sample(full_metrics: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Compare full-dataset metrics with those computed from the exported sample."""
    sample_metrics = compute_sample_metrics(sample_df).withColumnRenamed(
        "value", "sample_value"
    )
    return (
        full_metrics.withColumnRenamed("value", "full_value")
        .join(sample_metrics, "metric")
        .withColumn("diff", F.col("sample_value") - F.col("full_value"))
    )
