-- The order history cleaned anew from the changed source rows.
WITH raw_orders AS (FROM current_raw_orders)
FROM ({silver_orders})
