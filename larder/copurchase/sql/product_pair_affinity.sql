-- The pairs in five or more baskets, with confidence and lift.
SELECT
    *,
    together / orders_a AS confidence_ab,
    together / orders_b AS confidence_ba,
    together * (SELECT total_orders FROM gold_total_orders) / (orders_a * orders_b) AS lift
FROM product_pairs
WHERE together >= 5
