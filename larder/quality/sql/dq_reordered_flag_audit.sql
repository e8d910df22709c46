-- The lines whose flag is null or contradicts the customer's earlier orders.
SELECT DISTINCT *
FROM (
    SELECT user_id, order_id, order_number, product_id, reordered, (
        EXISTS (
            FROM gold_fact_order_lines AS earlier
            WHERE earlier.user_id = line.user_id
                AND earlier.product_id = line.product_id
                AND earlier.order_number < line.order_number
        )
    )::INTEGER AS expected
    FROM gold_fact_order_lines AS line
    WHERE order_number IS NOT NULL
)
WHERE reordered IS DISTINCT FROM expected
