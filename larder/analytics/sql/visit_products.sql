-- The distinct products of each numbered order of a customer.
SELECT DISTINCT user_id, order_number, product_id
FROM gold_fact_order_lines
WHERE order_number IS NOT NULL
