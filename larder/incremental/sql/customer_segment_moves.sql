-- The customers whose segment the order feed changes.
SELECT counts.*, was.Customer_Segment AS segment_before, now.Customer_Segment AS segment_after
FROM (
    SELECT user_id, count(old_row) AS orders_before, count(new_row) AS orders_after
    FROM (
        SELECT user_id, 1 AS old_row FROM silver_orders
        UNION ALL BY NAME SELECT user_id, 1 AS new_row FROM silver_orders_upsert
    )
    GROUP BY ALL
) AS counts
LEFT JOIN loyalty_segments AS was ON orders_before BETWEEN was.low AND was.high
LEFT JOIN loyalty_segments AS now ON orders_after BETWEEN now.low AND now.high
WHERE segment_before IS DISTINCT FROM segment_after
