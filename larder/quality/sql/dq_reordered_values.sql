-- The values of the reordered flag.
SELECT reordered FROM silver_order_products_prior GROUP BY ALL
