-- Demand, buyers and repeat buyers of every catalogue product.
SELECT
    product_id,
    count(order_id) AS line_count,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (own_orders >= 2) AS repeat_buyers,
    100 * avg(reordered) AS reorder_rate,
    avg(add_to_cart_order) AS avg_cart_position
FROM (SELECT DISTINCT product_id FROM silver_products)
LEFT JOIN (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY product_id, user_id) AS own_orders
    FROM gold_fact_order_lines
) USING (product_id)
GROUP BY ALL
