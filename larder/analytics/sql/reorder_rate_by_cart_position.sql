-- Lines and reorder rate per position in the cart.
SELECT add_to_cart_order, count(*) AS line_count, 100 * avg(reordered) AS reorder_rate
FROM gold_fact_order_lines
GROUP BY ALL
