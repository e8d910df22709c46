-- One line per order and product.
SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS copies
FROM silver_order_products_prior
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY add_to_cart_order NULLS LAST, reordered DESC NULLS LAST
)
