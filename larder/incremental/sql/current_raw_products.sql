-- The product rows as they would be delivered after all changes of the feed.
FROM raw_products ANTI JOIN product_feed USING (product_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM product_feed
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
