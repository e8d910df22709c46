-- Orders by their number of distinct products.
SELECT
    basket_size,
    count(*) AS total_orders,
    sum(count(*)) OVER (ORDER BY basket_size) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT count(DISTINCT product_id) AS basket_size
    FROM silver_orders
    LEFT JOIN silver_order_products_prior USING (order_id)
    GROUP BY order_id
)
GROUP BY basket_size
