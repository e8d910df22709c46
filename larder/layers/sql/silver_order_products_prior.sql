-- The lines that name an order and a product.
FROM raw_order_products_prior WHERE COLUMNS(['order_id', 'product_id']) IS NOT NULL
