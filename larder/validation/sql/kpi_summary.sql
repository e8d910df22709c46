-- The seven headline KPIs.
FROM rounded_ratios
UNION ALL SELECT 'total_orders', total_orders FROM gold_total_orders
UNION ALL SELECT 'total_customers', total_customers FROM gold_total_customers
