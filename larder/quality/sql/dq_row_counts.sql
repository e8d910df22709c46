-- Bronze beside silver rows for every source.
WITH sizes (source, layer, size) AS (
    SELECT 'aisles', 'bronze', count(*) FROM raw_aisles
    UNION ALL SELECT 'aisles', 'silver', count(*) FROM silver_aisles
    UNION ALL SELECT 'departments', 'bronze', count(*) FROM raw_departments
    UNION ALL SELECT 'departments', 'silver', count(*) FROM silver_departments
    UNION ALL SELECT 'products', 'bronze', count(*) FROM raw_products
    UNION ALL SELECT 'products', 'silver', count(*) FROM silver_products
    UNION ALL SELECT 'orders', 'bronze', count(*) FROM raw_orders WHERE eval_set = 'prior'
    UNION ALL SELECT 'orders', 'silver', count(*) FROM silver_orders
    UNION ALL SELECT 'order_products_prior', 'bronze', count(*) FROM raw_order_products_prior
    UNION ALL SELECT 'order_products_prior', 'silver', count(*) FROM silver_order_products_prior
)
SELECT
    source,
    max(size) FILTER (layer = 'bronze') AS bronze_count,
    max(size) FILTER (layer = 'silver') AS silver_count
FROM sizes
GROUP BY ALL
