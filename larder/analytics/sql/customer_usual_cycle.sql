-- Customers by the cycle they follow most often.
SELECT usual_cycle, count(*) AS total_customers, count(*) / sum(count(*)) OVER () AS customer_share
FROM (
    SELECT reorder_cycle AS usual_cycle
    FROM silver_orders
    WHERE days_since_prior_order BETWEEN 0 AND 30
    GROUP BY user_id, reorder_cycle
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY count(*) DESC, min(days_since_prior_order)
    )
)
GROUP BY usual_cycle
