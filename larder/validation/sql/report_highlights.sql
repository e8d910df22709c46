-- The leading rows of the KPI tables.
WITH figures (topic, places, label, total) AS (
    SELECT 'product', 1, * FROM gold_top_products_by_orders
    UNION ALL SELECT 'department', 1, * FROM gold_top_departments_by_orders
    UNION ALL SELECT 'customer_segment', 1, * FROM gold_customers_by_order_segment
    UNION ALL SELECT 'reorder_cycle', 1, * FROM gold_orders_by_reorder_cycle
    UNION ALL SELECT 'weekday', 2, * FROM gold_orders_by_day_of_week
    UNION ALL SELECT 'hour', 6, am_pm, total_orders FROM gold_orders_by_hour_of_day
)
SELECT
    topic,
    row_number() OVER (PARTITION BY topic ORDER BY total DESC, label)::INTEGER AS place,
    label,
    total
FROM figures
WHERE label NOT IN ('Unknown', 'First order')
QUALIFY place <= places
