-- The day of each numbered order, counted from the customer's first.
SELECT *, (sum(gap_days) OVER (PARTITION BY user_id ORDER BY order_number))::BIGINT AS day_offset
FROM (
    SELECT user_id, order_number, if(
        order_number = min(order_number) OVER (PARTITION BY user_id),
        0,
        greatest(ifnull(max(days_since_prior_order), 0), 0)
    ) AS gap_days
    FROM silver_orders
    WHERE order_number IS NOT NULL
    GROUP BY user_id, order_number
)
