-- The KPIs of the sample beside those of the whole data.
WITH buyers AS (
    SELECT count(DISTINCT order_id) AS order_count FROM sample_customer_lines GROUP BY user_id
),
ratios (metric, total, parts) AS (
    SELECT 'avg_orders_per_customer', sum(order_count), count(*) FROM buyers
    UNION ALL
    SELECT 'pct_repeat_customers', 100 * count_if(order_count >= 2), count(*) FROM buyers
    UNION ALL
    SELECT 'reorder_rate', 100 * sum(reordered), count(reordered) FROM sample_customer_lines
    UNION ALL
    SELECT 'avg_reorder_cycle', sum(days_since_prior_order), count(days_since_prior_order)
    FROM sample_customer_lines
    WHERE reordered = 1
    UNION ALL
    SELECT 'avg_days_between_orders', sum(days_since_prior_order), count(days_since_prior_order)
    FROM (SELECT DISTINCT user_id, order_id, days_since_prior_order FROM sample_customer_lines)
)
SELECT
    metric,
    value AS full_value,
    sign(total) * ((200 * abs(total) + parts) // (2 * nullif(parts, 0))) / 100 AS sample_value,
    sample_value - full_value AS diff
FROM ratios
JOIN kpi_summary USING (metric)
