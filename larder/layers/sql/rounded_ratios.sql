-- The KPIs that are ratios, rounded to two decimals, halves away from zero, in whole numbers.
WITH ratios (metric, total, parts) AS (
    SELECT 'avg_orders_per_customer', count(*), count(DISTINCT user_id) FROM silver_orders
    UNION ALL
    SELECT 'pct_repeat_customers', 100 * count_if(total_orders >= 2), count(*)
    FROM gold_dim_customers
    UNION ALL
    SELECT 'reorder_rate', 100 * sum(reordered), count(reordered) FROM gold_fact_order_lines
    UNION ALL
    SELECT 'avg_days_between_orders', sum(days_since_prior_order), count(days_since_prior_order)
    FROM silver_orders
    UNION ALL
    SELECT 'avg_reorder_cycle', sum(days_since_prior_order), count(days_since_prior_order)
    FROM gold_fact_order_lines
    WHERE reordered = 1
)
SELECT metric, sign(total) * ((200 * abs(total) + parts) // (2 * nullif(parts, 0))) / 100 AS value
FROM ratios
