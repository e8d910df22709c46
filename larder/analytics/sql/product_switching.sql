-- The swaps within an aisle that at least two customers made.
WITH placed AS (SELECT product_id, min(aisle_id) AS aisle_id FROM silver_products GROUP BY ALL),
swaps AS (
    SELECT user_id, from_product, unnest([id FOR id IN later IF id NOT IN earlier]) AS to_product
    FROM (
        SELECT *, unnest([id FOR id IN earlier IF id NOT IN later]) AS from_product
        FROM consecutive_visits
    )
)
SELECT
    from_product,
    to_product,
    origin.aisle_id,
    count(*) AS switch_count,
    count(DISTINCT user_id) AS total_customers
FROM swaps
JOIN placed AS origin ON origin.product_id = from_product
JOIN placed AS target ON target.product_id = to_product
WHERE origin.aisle_id = target.aisle_id
GROUP BY ALL
HAVING total_customers >= 2
