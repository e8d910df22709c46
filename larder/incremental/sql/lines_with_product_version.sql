-- Each line event with the version of its product that held when it was added.
SELECT
    event_id, order_id, line.product_id, added_at, product_name, aisle_id, department_id, valid_from,
    CASE
        WHEN valid_to IS NOT NULL THEN 'closed'
        WHEN version.product_id IS NOT NULL THEN 'current'
        WHEN line.product_id IN (SELECT product_id FROM product_history) THEN 'not_listed'
        ELSE 'unknown'
    END AS status
FROM line_events AS line
LEFT JOIN product_history AS version
    ON version.product_id = line.product_id
    AND coalesce(valid_from, '-infinity') <= added_at
    AND added_at < coalesce(valid_to, 'infinity')
