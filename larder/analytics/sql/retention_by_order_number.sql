-- Customers who go on to the next order number.
WITH reached AS (
    SELECT DISTINCT user_id, order_number FROM silver_orders WHERE order_number IS NOT NULL
),
funnel AS (
    SELECT this.order_number, count(*) AS total_customers, count(later.user_id) AS continued
    FROM reached AS this
    LEFT JOIN reached AS later
        ON later.user_id = this.user_id AND later.order_number = this.order_number::BIGINT + 1
    GROUP BY ALL
)
SELECT funnel.*, continued / total_customers AS retention, 100 * avg(reordered) AS reorder_rate
FROM funnel
LEFT JOIN gold_fact_order_lines USING (order_number)
GROUP BY ALL
