-- The order rows that reach the fact.
FROM silver_orders SEMI JOIN silver_order_products_prior USING (order_id)
