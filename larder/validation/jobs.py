"""Jobs that summarize and reconcile the KPIs, and draw the validation samples."""

from pyspark.sql import DataFrame, SparkSession

from larder.layers import jobs as layers
from larder.layers import kpis
from larder.layers.tables import SUMMARIZERS, Tables
from larder.session import run_concurrently
from larder.storage.scratch import materialize
from larder.storage.warehouse import Warehouse
from larder.validation import highlights, reconcile, samples

SAMPLE_TABLE = "excel_validation_sample_co"

KPI_JOBS_BY_TOPIC = {
    "product": layers.gold_top_products_by_orders,
    "department": layers.gold_top_departments_by_orders,
    "customer_segment": layers.gold_customers_by_order_segment,
    "reorder_cycle": layers.gold_orders_by_reorder_cycle,
    "weekday": layers.gold_orders_by_day_of_week,
    "hour": layers.gold_orders_by_hour_of_day,
}


def kpi_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the seven headline KPIs as (metric, value) rows for the report."""
    tables = Tables(spark, data_dir, warehouse)
    return kpis.compute_headline_kpis(tables.sales, tables.orders, tables.dim_customers)


def kpi_reconcile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the headline KPIs with the uploaded spreadsheet and flag differences over 5%."""
    sheet_df = Tables(spark, data_dir, warehouse).kpi_sheet
    return reconcile.compare_with_sheet(
        kpi_summary(spark, data_dir, warehouse), sheet_df
    )


def report_highlights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the top product, department, segment and reorder cycle, and the peak days and hours.

    The underlying KPI tables are rebuilt to include any data loaded since the last refresh.
    """
    tables = Tables(spark, data_dir, warehouse)
    run_concurrently(spark, tables.summarize, SUMMARIZERS)

    def run_kpi_job(topic: str) -> tuple[str, DataFrame]:
        return topic, KPI_JOBS_BY_TOPIC[topic](spark, data_dir, tables.warehouse)

    if tables.warehouse.table("gold_fact_order_lines").exists():
        return highlights.get_top_entries(
            dict(run_concurrently(spark, run_kpi_job, KPI_JOBS_BY_TOPIC))
        )
    # Without summary tables each job joins all orders, so run sequentially to limit broadcast memory.
    return highlights.get_top_entries(dict(map(run_kpi_job, KPI_JOBS_BY_TOPIC)))


def sample_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the 5,000 customers in the validation sample, including those with no order lines."""
    return samples.draw_customer_sample(
        Tables(spark, data_dir, warehouse).dim_customers
    )


def sample_customer_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all order lines of 5,000 random customers for export, with segment and product details."""
    tables = Tables(spark, data_dir, warehouse)
    sampled_customers = materialize(samples.draw_customer_sample(tables.dim_customers))
    lines = samples.get_sample_lines(
        sampled_customers, tables.fact_of(sampled_customers), tables.dim_products
    )
    return tables.store(SAMPLE_TABLE, lines)


def sample_kpi_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute the KPIs from the exported sample and compare them with the full-dataset KPIs."""
    tables = Tables(spark, data_dir, warehouse)
    full_metrics = kpis.compute_headline_kpis(
        tables.sales, tables.orders, tables.dim_customers, with_totals=False
    )
    return reconcile.compare_with_sample(
        full_metrics, sample_customer_lines(spark, data_dir, warehouse)
    )


def sample_customers_by_segment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Draw a weighted sample of about 5,000 customers, stratified by loyalty segment."""
    return samples.draw_stratified_sample(
        Tables(spark, data_dir, warehouse).dim_customers
    )
