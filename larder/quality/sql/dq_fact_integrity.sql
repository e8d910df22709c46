-- The ids whose rows fall out of the fact or of the product KPIs.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'unknown_order' AS issue, order_id AS id
    FROM silver_order_products_prior ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'dropped_order', order_id
    FROM silver_order_products_prior
    SEMI JOIN raw_orders USING (order_id)
    ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'order_without_lines', order_id
    FROM silver_orders ANTI JOIN silver_order_products_prior USING (order_id)
    UNION ALL
    SELECT 'unknown_product', product_id
    FROM silver_order_products_prior ANTI JOIN silver_products USING (product_id)
)
GROUP BY ALL
