-- Orders per weekday and hour.
SELECT
    *,
    total_orders / sum(total_orders) OVER (PARTITION BY order_day) AS share_of_day,
    (rank() OVER (ORDER BY total_orders DESC))::INTEGER AS week_rank
FROM (
    SELECT order_day, order_hour_of_day, count(DISTINCT order_id) AS total_orders
    FROM orders_with_lines
    GROUP BY ALL
)
