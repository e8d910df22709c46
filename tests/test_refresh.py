"""Test the full refresh, including complete runs, reruns and interrupted runs."""

import uuid

import pytest
from larder.errors import InputError
from larder.layers import bronze, jobs
from larder.layers.tables import Tables
from larder.plans import refresh
from larder.sources.csv import write_csv
from larder.sources.parquet import read_source, source_path
from larder.storage.warehouse import Warehouse

SHORT_REFRESH = {
    "silver": {"silver_orders": jobs.silver_orders},
    "star": {"gold_dim_customers": jobs.gold_dim_customers},
    "reports": {"gold_pct_repeat_customers": jobs.gold_pct_repeat_customers},
}


@pytest.fixture(scope="module")
def run_refresh(spark, sample_tables, tmp_path_factory):
    """Return a function that refreshes a warehouse from CSV exports of the sample tables."""
    csv_dir = str(tmp_path_factory.mktemp("sources"))
    for source in bronze.CSV_SOURCES:
        write_csv(
            read_source(spark, sample_tables, f"raw_{source}"),
            f"{csv_dir}/{source}.csv",
        )
    lines_path = source_path(sample_tables, "raw_order_products_prior")

    def run(database, **options):
        options = {"lines_path": lines_path, **options}
        return dict(
            refresh.refresh_warehouse(spark, csv_dir, database, **options).collect()
        )

    return run


@pytest.fixture(scope="module")
def database():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def sizes(run_refresh, database):
    return run_refresh(database)


@pytest.mark.usefixtures("sizes")
def test_kpis_read_summary_tables_instead_of_fact_table(spark, database, sample_tables):
    tables = Tables(spark, sample_tables, Warehouse.open(spark, database))
    for df in (tables.sales, tables.product_lines):
        assert all("/summary_" in file for file in df.inputFiles())


def test_refresh_rerun_leaves_no_stale_or_duplicate_rows(
    spark, run_refresh, database, sizes
):
    old_files = spark.table(f"{database}.gold_fact_order_lines").inputFiles()
    assert run_refresh(database, lines_path=None) == sizes
    assert not {*old_files} & {
        *spark.table(f"{database}.gold_fact_order_lines").inputFiles()
    }


def test_refresh_requires_order_lines_table(run_refresh, warehouse):
    with pytest.raises(InputError, match="bronze_order_products_prior"):
        run_refresh(warehouse.database, lines_path=None)


def test_strict_refresh_fails_on_invalid_data_before_gold_layer(
    spark, run_refresh, warehouse
):
    with pytest.raises(Exception, match="not a readable number"):
        run_refresh(warehouse.database, strict=True)
    table_names = Warehouse.open(spark, warehouse.database).table_names()
    assert "bronze_orders" in table_names and "silver_orders" not in table_names
    assert not [name for name in table_names if name.startswith("gold_")]


def test_resume_rejects_different_input_paths(warehouse, sample_tables, odd_tables):
    refresh.run_stages(warehouse, sample_tables, SHORT_REFRESH, stop_after="silver")
    with pytest.raises(InputError, match="resume it from there"):
        refresh.run_stages(warehouse, odd_tables, SHORT_REFRESH, resume=True)
    with pytest.raises(InputError, match="resume it from there"):
        refresh.run_stages(
            warehouse, sample_tables, SHORT_REFRESH, lines_path="/new", resume=True
        )
