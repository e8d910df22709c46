-- The size of every silver and gold table, and the run that builds it when the first stops early.
FROM (
    SELECT 'silver_aisles', count(*), 1 FROM silver_aisles
    UNION ALL SELECT 'silver_departments', count(*), 1 FROM silver_departments
    UNION ALL SELECT 'silver_products', count(*), 1 FROM silver_products
    UNION ALL SELECT 'silver_orders', count(*), 1 FROM silver_orders
    UNION ALL SELECT 'silver_order_products_prior', count(*), 1 FROM silver_order_products_prior
    UNION ALL SELECT 'gold_avg_days_between_orders', count(*), 2 FROM gold_avg_days_between_orders
    UNION ALL SELECT 'gold_avg_days_reorder_cycle', count(*), 2 FROM gold_avg_days_reorder_cycle
    UNION ALL SELECT 'gold_avg_orders_per_customer', count(*), 2 FROM gold_avg_orders_per_customer
    UNION ALL SELECT 'gold_customers_by_order_segment', count(*), 2
    FROM gold_customers_by_order_segment
    UNION ALL SELECT 'gold_dim_customers', count(*), 2 FROM gold_dim_customers
    UNION ALL SELECT 'gold_dim_products', count(*), 2 FROM gold_dim_products
    UNION ALL SELECT 'gold_fact_order_lines', count(*), 2 FROM gold_fact_order_lines
    UNION ALL SELECT 'gold_orders_by_day_of_week', count(*), 2 FROM gold_orders_by_day_of_week
    UNION ALL SELECT 'gold_orders_by_hour_of_day', count(*), 2 FROM gold_orders_by_hour_of_day
    UNION ALL SELECT 'gold_orders_by_reorder_cycle', count(*), 2 FROM gold_orders_by_reorder_cycle
    UNION ALL SELECT 'gold_pct_repeat_customers', count(*), 2 FROM gold_pct_repeat_customers
    UNION ALL SELECT 'gold_reorder_rate', count(*), 2 FROM gold_reorder_rate
    UNION ALL SELECT 'gold_top_departments_by_orders', count(*), 2
    FROM gold_top_departments_by_orders
    UNION ALL SELECT 'gold_top_products_by_orders', count(*), 2 FROM gold_top_products_by_orders
    UNION ALL SELECT 'gold_total_customers', count(*), 2 FROM gold_total_customers
    UNION ALL SELECT 'gold_total_orders', count(*), 2 FROM gold_total_orders
) AS sizes (table_name, row_count, built_in_run)
