-- The distinct products of each order in the fact.
SELECT DISTINCT order_id, product_id FROM gold_fact_order_lines
