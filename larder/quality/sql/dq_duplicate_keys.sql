-- The keys that occur more than once in a silver table.
SELECT *, count(*) AS cnt
FROM (
    SELECT 'silver_order_products_prior', order_id, product_id FROM silver_order_products_prior
    UNION ALL SELECT 'silver_orders', order_id, NULL FROM silver_orders
    UNION ALL SELECT 'silver_products', product_id, NULL FROM silver_products
    UNION ALL SELECT 'silver_aisles', aisle_id, NULL FROM silver_aisles
    UNION ALL SELECT 'silver_departments', department_id, NULL FROM silver_departments
) AS all_keys (table_name, key_1, key_2)
GROUP BY ALL
HAVING cnt >= 2
