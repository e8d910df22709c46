"""Tests for the star schema, KPIs and quality checks on data small enough to verify by hand."""

import pytest

from larder.errors import ReconciliationError
from larder.layers import jobs, kpis, silver
from larder.layers.tables import Tables
from larder.quality import jobs as quality
from larder.quality import repairs
from larder.validation import jobs as validation
from tests.support import to_multiset, frame, make_line, order, product, write_sources


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("shop"),
        raw_orders=[
            order(9, "ann", number=1, dow=0, hour="08"),
            order(10, "ann", number=2, days="7.0", dow=1, hour=13),
            order(2, "ann", number=3, days="31.0"),
            order(3, "bob", days="n/a", dow=1, hour=24),
            order(4, "bob", eval_set="train"),
            order(5, None),
            order(6, "cy"),
        ],
        raw_order_products_prior=[
            make_line(9, "tea"),
            make_line(10, "tea", reordered=1),
            make_line(10, "unlisted", reordered=1),
            make_line(3, "other tea", reordered=None),
            make_line(4, "tea"),
            make_line("09", "tea"),
            make_line(9, None),
        ],
        raw_products=[
            product("tea", "Tea", 1, 1),
            product("other tea", "Tea", None, 2),
            product("jam", "Jam", 2, 1),
            product("unlisted", None, 1, 1),
        ],
        raw_aisles=[("1", "drinks"), ("2", "spreads"), ("2", "sweets")],
        raw_departments=[("1", "pantry"), ("2", None)],
        kpi_sheet=[
            ("total_orders", 3.1),
            ("total_orders", 3.2),
            ("Reorder_Rate", 66.67),
        ],
    )


def test_fact_table_contains_only_lines_of_valid_orders(spark, shop):
    fact_df = jobs.gold_fact_order_lines(spark, shop)
    assert to_multiset(
        fact_df.select("user_id", "product_id", "order_day", "reorder_cycle")
    ) == to_multiset(
        [
            ("ann", "tea", "Sun", "First order"),
            ("ann", "tea", "Mon", "4-7 days"),
            ("ann", "unlisted", "Mon", "4-7 days"),
            ("bob", "other tea", "Mon", "First order"),
        ]
    )


def test_products_default_to_unknown_and_fan_out_on_duplicate_aisle_id(spark, shop):
    assert to_multiset(jobs.gold_dim_products(spark, shop)) == to_multiset(
        [
            ("tea", "Tea", "drinks", "pantry"),
            ("other tea", "Tea", "Unknown", "Unknown"),
            ("jam", "Jam", "spreads", "pantry"),
            ("jam", "Jam", "sweets", "pantry"),
        ]
    )


def test_first_and_last_order_ids_compare_as_strings(spark, shop):
    customer = jobs.gold_dim_customers(spark, shop).where("user_id = 'ann'").first()
    assert customer[1:6] == ("10", "9", 3, "New (3–5)", 1)


def test_each_summary_kpi_uses_its_own_population(spark, shop):
    assert dict(validation.kpi_summary(spark, shop).collect()) == {
        "total_orders": 3,
        "total_customers": 2,
        "reorder_rate": 66.67,
        "avg_reorder_cycle": 7,
        "avg_orders_per_customer": 1.67,
        "pct_repeat_customers": 33.33,
        "avg_days_between_orders": 19,
    }


def test_kpi_reconciliation_matches_by_exact_name_within_five_percent(spark, shop):
    reconciled_df = validation.kpi_reconcile(spark, shop).dropna(subset="sheet_value")
    statuses = dict(reconciled_df.select("sheet_value", "status").collect())
    assert statuses == {3.1: "match", 3.2: "mismatch", 66.67: "missing"}


def test_top_products_groups_by_name_and_excludes_unknown_products(spark, shop):
    assert jobs.gold_top_products_by_orders(spark, shop).collect() == [("Tea", 3)]


def test_ranked_tables_are_sorted_descending(spark, shop):
    assert jobs.gold_orders_by_day_of_week(spark, shop).collect() == [
        ("Mon", 2),
        ("Sun", 1),
    ]


def test_top_n_breaks_ties_by_name_ascending(spark):
    counts = frame(spark, "name string, total long", [("a", 1), ("B", 1), ("z", 2)])
    assert kpis.get_top_n(counts, 2).collect() == [("z", 2), ("B", 1)]


def test_strict_load_fails_on_non_numeric_value_and_preserves_table(
    spark, shop, warehouse
):
    original_rows = to_multiset(jobs.silver_orders(spark, shop, warehouse))
    with pytest.raises(
        Exception, match="days_since_prior_order is not a readable number: 'n/a'"
    ):
        jobs.silver_orders(spark, shop, warehouse, strict=True)
    assert to_multiset(warehouse.read("silver_orders")) == original_rows


def test_strict_load_ignores_non_numeric_values_in_dropped_orders(spark):
    rows = [order(1), order(2, days="n/a", eval_set="test"), order(None, dow="x")]
    assert (
        len(
            silver.clean_orders(frame(spark, "raw_orders", rows), strict=True).collect()
        )
        == 1
    )


def test_numeric_ids_are_cast_to_strings(spark):
    schema = "order_id long, product_id long, add_to_cart_order int, reordered int"
    lines = silver.clean_lines(frame(spark, schema, [(2**40, 7, 1, 0)]))
    assert lines.collect() == [("1099511627776", "7", 1, 0)]


def test_bronze_lines_read_source_files_without_copying(spark, shop):
    source_df = Tables(spark, shop).source("raw_order_products_prior")
    assert (
        jobs.bronze_order_products_prior(spark, shop).inputFiles()
        == source_df.inputFiles()
    )


def test_preview_returns_five_rows_from_table(spark, sample_tables):
    preview = to_multiset(jobs.preview_silver_orders(spark, sample_tables))
    assert preview.total() == 5 and preview <= to_multiset(
        Tables(spark, sample_tables).orders
    )


def test_null_aisle_id_is_reported_as_orphan_and_count_is_logged(spark, shop, caplog):
    assert quality.dq_products_orphan_rows(spark, shop).collect() == [
        ("other tea", "Tea", None)
    ]
    assert "invalid_aisles: 1" in caplog.text


def test_dropped_orders_are_quarantined_with_reason(spark, shop, warehouse):
    quality.silver_orders_quarantine(spark, shop, warehouse)
    reasons = warehouse.read("silver_orders_quarantine").select("order_id", "reason")
    assert dict(reasons.collect()) == {"4": "other_set", "5": "null_user_id"}


def test_reconciliation_fails_on_missing_rows(spark):
    with pytest.raises(ReconciliationError):
        repairs.validate_row_counts(
            spark.range(5), kept=spark.range(3), dropped=spark.range(1)
        )
