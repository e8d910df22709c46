-- The fact rebuilt from the changed orders and from all lines.
WITH silver_orders AS (FROM silver_orders_upsert),
silver_order_products_prior AS (
    FROM silver_order_products_prior
    UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered FROM line_events
)
FROM ({gold_fact_order_lines})
