-- The customers whose orders do not form the sequence 1, 2, ... with a gap from the second on.
SELECT
    user_id,
    max(order_number) - count(DISTINCT order_number) AS missing_numbers,
    count(DISTINCT (order_number, order_id)) - count(DISTINCT order_number) AS surplus_orders,
    count(DISTINCT (order_number, order_id))
        FILTER ((reorder_cycle IS NOT DISTINCT FROM 'First order') <> (order_number = 1))
        AS mislabelled_orders
FROM silver_orders
WHERE order_number >= 1
GROUP BY ALL
HAVING missing_numbers + surplus_orders + mislabelled_orders > 0
