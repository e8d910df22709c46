-- Customers with their order counts and segments.
SELECT * EXCLUDE (low, high)
FROM (
    SELECT
        user_id,
        min(order_id) AS first_order_id,
        max(order_id) AS last_order_id,
        count(*) AS total_orders
    FROM silver_orders
    GROUP BY ALL
)
JOIN loyalty_segments ON total_orders BETWEEN low AND high
