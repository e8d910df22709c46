-- The product sets in at least 0.1% of the baskets, and in at least ten.
WITH RECURSIVE occurrences (order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM basket_products
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences
    JOIN basket_products USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= (SELECT greatest(10, total_orders / 1000) FROM gold_total_orders)
)
SELECT
    product_ids,
    len(product_ids)::INTEGER AS set_size,
    count(*) AS total_orders,
    count(*) / (SELECT total_orders FROM gold_total_orders) AS support
FROM occurrences
WHERE len(product_ids) >= 2
GROUP BY product_ids
