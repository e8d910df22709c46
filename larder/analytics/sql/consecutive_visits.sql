-- The products of every two visits of a customer whose numbers differ by one.
WITH visits AS (
    SELECT user_id, order_number, list(product_id) AS products FROM visit_products GROUP BY ALL
)
SELECT this.user_id, this.products AS earlier, next_one.products AS later
FROM visits AS this
JOIN visits AS next_one
    ON next_one.user_id = this.user_id AND next_one.order_number = this.order_number::BIGINT + 1
