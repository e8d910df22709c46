-- The events of the line feed that name an order and a product, each once.
SELECT DISTINCT * FROM line_feed WHERE COLUMNS(['order_id', 'product_id']) IS NOT NULL
