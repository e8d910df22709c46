-- One row about each customer.
WITH ordering AS (
    SELECT
        user_id,
        count(DISTINCT order_id) AS distinct_orders,
        first(order_id ORDER BY order_number, order_id)
            FILTER (order_number IS NOT NULL) AS earliest_order_id,
        first(order_id ORDER BY order_number DESC, order_id)
            FILTER (order_number IS NOT NULL) AS latest_order_id,
        avg(days_since_prior_order) AS avg_days_between_orders,
        first(order_day ORDER BY on_day DESC, order_day) AS usual_day
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, order_day) AS on_day FROM silver_orders)
    GROUP BY ALL
)
SELECT
    ordering.*,
    count(product_id) AS line_count,
    count(DISTINCT product_id) AS distinct_products,
    100 * avg(reordered) AS reorder_rate
FROM ordering
LEFT JOIN gold_fact_order_lines USING (user_id)
GROUP BY ALL
