-- The products that chains of strong links tie together.
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS origin, unnest([product_b, product_a]) AS target
    FROM product_pairs
    WHERE together >= 3 AND 100 * together >= 4 * (orders_a + orders_b - together)
),
smallest (product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM basket_products
    UNION ALL
    SELECT target, min(changed.group_id)
    FROM smallest AS changed
    JOIN links ON origin = changed.product_id
    JOIN recurring.smallest AS known ON known.product_id = target
    WHERE changed.group_id < known.group_id
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
