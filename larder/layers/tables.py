"""Table access for jobs: each table is read from the warehouse or derived from the sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.measures import sum_columns
from larder.layers import bronze, silver, star
from larder.operators import parcels, pruning
from larder.session import JOB_SETTINGS, set_if_unset, increase_shuffle_partitions
from larder.sources.parquet import read_source, source_path
from larder.storage import buckets
from larder.storage.scratch import materialize
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse

CLEANERS = {
    "aisles": silver.clean_aisles,
    "departments": silver.clean_departments,
    "products": silver.clean_products,
    "orders": silver.clean_orders,
    bronze.LINE_SOURCE: silver.clean_lines,
}

LARGE_SOURCES = ("orders", bronze.LINE_SOURCE)

FEED_LINES = "silver_feed_lines"
INGESTED_ORDERS = "silver_filed_orders"
ORDER_CHANGELOG = "silver_order_changes"
PRODUCT_CHANGELOG = "silver_product_changes"

# Maps each incremental load's state table to its target table.
TARGET_TABLES = {
    FEED_LINES: "silver_order_products_prior",
    INGESTED_ORDERS: "silver_orders",
    ORDER_CHANGELOG: "silver_orders",
    PRODUCT_CHANGELOG: "gold_dim_products",
}

# Sorted by order_id within each file, so loads can skip Parquet pages for unrelated orders.
TABLES_BUCKETED_BY_ORDER = ("silver_orders", "silver_order_products_prior")

ORDER_SALES = "summary_order_sales"
PRODUCT_LINES = "summary_product_lines"

# These tables are joined or grouped by order, so they inherit the bucketing of their inputs.
BUCKETING_SOURCES = {
    "gold_fact_order_lines": TABLES_BUCKETED_BY_ORDER,
    ORDER_SALES: ("gold_fact_order_lines",),
}

# Together, these two summaries cover everything the KPI tables need from the fact table.
SUMMARIZERS = {ORDER_SALES: star.sales_per_order, PRODUCT_LINES: star.lines_per_product}


class Tables:
    """Read and write access to the tables a job uses.

    Tables that exist in `warehouse` are read from there, so reports on a refreshed warehouse do
    not recompute the fact table join. Other tables are derived lazily from the upstream layer,
    and ultimately from the Parquet sources in `data_dir`. If no warehouse is given, writes go to
    a new scratch warehouse in the cluster's shared directory.

    Because job results are evaluated lazily, any defaults applied from `JOB_SETTINGS` and the
    shuffle partition count sized for the sources remain set on the session.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ):
        set_if_unset(spark, JOB_SETTINGS)
        increase_shuffle_partitions(spark, _get_large_source_paths(data_dir))
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = warehouse or Warehouse.scratch(spark)

    def source(self, name: str) -> DataFrame:
        """Read a raw source table or feed."""
        return read_source(self.spark, self.data_dir, name)

    def bronze(self, source: str) -> DataFrame:
        """Return the unfiltered bronze table for one of `bronze.SOURCES`."""
        return self._stored_or(f"bronze_{source}", lambda: self.source(f"raw_{source}"))

    def silver(self, source: str) -> DataFrame:
        """Return the cleaned silver table for one of `bronze.SOURCES`."""
        return self._stored_or(
            f"silver_{source}", lambda: CLEANERS[source](self.bronze(source))
        )

    @property
    def aisles(self) -> DataFrame:
        return self.silver("aisles")

    @property
    def departments(self) -> DataFrame:
        return self.silver("departments")

    @property
    def products(self) -> DataFrame:
        return self.silver("products")

    @property
    def orders(self) -> DataFrame:
        return self.silver("orders")

    @property
    def lines(self) -> DataFrame:
        """Silver order lines, including those ingested from the feed since the last refresh."""
        lines = self.silver(bronze.LINE_SOURCE)
        feed_table = self.load_state(FEED_LINES)
        return (
            lines.unionByName(feed_table.read().drop("event_id"))
            if feed_table.exists()
            else lines
        )

    @property
    def fact(self) -> DataFrame:
        return self._stored_or(
            "gold_fact_order_lines",
            lambda: star.fact_order_lines(self.lines, self.orders),
        )

    def fact_keys(self) -> DataFrame:
        """Return (order_id, product_id) for every fact row.

        The join neither drops nor duplicates a line that matches exactly one order row. If the
        fact table is not stored, a Bloom filter therefore restricts the join to lines whose
        order may be missing or duplicated.
        """
        keys = ["order_id", "product_id"]
        fact = self.warehouse.find("gold_fact_order_lines")
        if fact is not None:
            return fact.select(keys)
        lines, orders = self.lines, self.orders
        order_ids = lines.select("order_id", F.lit(0)).union(
            orders.select("order_id", F.lit(1))
        )
        row_counts = (
            order_ids.toDF("order_id", "rows")
            .groupBy("order_id")
            .agg(*sum_columns("rows"))
        )
        missing_or_duplicate_ids = materialize(
            row_counts.where(F.col("rows") != 1).select("order_id")
        )
        needs_join = pruning.build_bloom_filter(missing_or_duplicate_ids, "order_id")
        joined = star.fact_order_lines(
            lines.where(needs_join), orders.where(needs_join)
        )
        return lines.where(~needs_join).select(keys).union(joined.select(keys))

    def fact_of(self, customers: DataFrame) -> DataFrame:
        """Return the fact rows for a small set of customers.

        If the fact table is not stored, orders are filtered to these customers before the join.
        """
        fact = self.warehouse.find("gold_fact_order_lines")
        if fact is not None:
            return fact.join(customers, "user_id", "left_semi").select(fact.columns)
        customer_orders = materialize(
            self.orders.join(customers, "user_id", "left_semi")
        )
        return star.fact_order_lines(self.lines, customer_orders)

    @property
    def sales(self) -> DataFrame:
        """Orders with their line totals, for metrics that do not need product columns.

        No join is needed if the fact table is stored. Otherwise lines are aggregated first.
        """
        if (summary := self._summary(ORDER_SALES)).exists():
            return summary.read()
        fact = self.warehouse.find("gold_fact_order_lines")
        return (
            star.aggregate_order_sales(self.lines, self.orders)
            if fact is None
            else star.add_line_totals(fact)
        )

    @property
    def product_lines(self) -> DataFrame:
        """Fact row counts per product."""
        summary = self._summary(PRODUCT_LINES)
        return summary.read() if summary.exists() else star.lines_per_product(self.fact)

    @property
    def dim_products(self) -> DataFrame:
        return self._stored_or(
            "gold_dim_products",
            lambda: star.dim_products(self.products, self.aisles, self.departments),
        )

    @property
    def dim_customers(self) -> DataFrame:
        return self._stored_or(
            "gold_dim_customers", lambda: star.dim_customers(self.orders)
        )

    @property
    def kpi_sheet(self) -> DataFrame:
        return self._stored_or("kpi_sheet", lambda: self.source("kpi_sheet"))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table and return the stored result."""
        table = self.warehouse.table(name)
        if name not in TABLES_BUCKETED_BY_ORDER:
            return table.replace(df, self._inherited_layout(name))
        if not self.warehouse.bucket_database or buckets.has_hot_key(df, "order_id"):
            return table.replace(df.sortWithinPartitions("order_id"))
        bucket_spec = max(
            buckets.estimate_bucket_spec(self.bronze(source), "order_id")
            for source in LARGE_SOURCES
        )
        return table.replace(
            parcels.repartition(df, bucket_spec.number, bucket_spec.key), bucket_spec
        )

    def store_if_absent(self, name: str, df: DataFrame) -> None:
        """Create the table if it does not exist, to bootstrap an incremental job."""
        if not self.warehouse.table(name).exists():
            self.store(name, df)

    def load_state(self, name: str) -> Table:
        """Return the incremental load state table for a key of `TARGET_TABLES`.

        The state is invalidated atomically when its target table is rebuilt. A full refresh
        therefore restarts from the sources, and one that fails before the rebuild loses no state.
        """
        return self.warehouse.table(
            name, self.warehouse.table(TARGET_TABLES[name]).edition()
        )

    def summarize(self, name: str) -> None:
        """Store a `SUMMARIZERS` summary of the stored fact table, unless it is up to date."""
        if self.warehouse.table("gold_fact_order_lines").exists():
            summary = self._summary(name)
            if not summary.exists():
                summary.replace(
                    SUMMARIZERS[name](self.fact), self._inherited_layout(name)
                )

    def _inherited_layout(self, name: str) -> buckets.BucketSpec | None:
        bucket_specs = {
            self.warehouse.table(source).layout()
            for source in BUCKETING_SOURCES.get(name, ())
        }
        return bucket_specs.pop() if len(bucket_specs) == 1 else None

    def _summary(self, name: str) -> Table:
        return self.warehouse.table(
            name, self.warehouse.table("gold_fact_order_lines").version()
        )

    def _stored_or(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        stored = self.warehouse.find(name)
        return derive() if stored is None else stored


def _get_large_source_paths(data_dir: str) -> list[str]:
    return [
        source_path(data_dir, "line_feed"),
        *(source_path(data_dir, f"raw_{source}") for source in LARGE_SOURCES),
        *(bronze.csv_path(data_dir, source) for source in LARGE_SOURCES),
    ]
