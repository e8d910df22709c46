-- The order rows as they would be delivered after all changes of the feed.
FROM raw_orders ANTI JOIN order_feed USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
