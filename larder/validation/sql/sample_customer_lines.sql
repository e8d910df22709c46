-- All lines of the sampled customers, with segment and product names.
FROM gold_fact_order_lines
JOIN sample_customers USING (user_id)
JOIN gold_dim_products USING (product_id)
