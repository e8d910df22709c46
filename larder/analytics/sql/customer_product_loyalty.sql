-- The products that a customer bought on several visits.
WITH runs AS (
    SELECT
        user_id, product_id, count(*) AS size, min(order_number) AS low, max(order_number) AS high
    FROM (
        SELECT *, order_number - row_number() OVER (
            PARTITION BY user_id, product_id ORDER BY order_number
        ) AS run
        FROM visit_products
    )
    GROUP BY user_id, product_id, run
),
habits AS (
    SELECT
        user_id,
        product_id,
        sum(size)::BIGINT AS times_bought,
        min(low) AS first_order_number,
        max(high) AS last_order_number,
        max(size) AS longest_streak
    FROM runs
    GROUP BY ALL
    HAVING times_bought >= 2
)
SELECT habits.*, any_value(times_bought) / count(*) AS share_since_first
FROM habits
JOIN (SELECT DISTINCT user_id, order_number FROM visit_products) USING (user_id)
WHERE order_number >= first_order_number
GROUP BY ALL
