-- The fact rows of known products, once per row of the product dimension.
FROM gold_fact_order_lines JOIN gold_dim_products USING (product_id)
