-- Rows and filled values for the key columns of the silver tables.
WITH counts AS (
    SELECT 'silver_aisles' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM silver_aisles
    UNION ALL BY NAME
    SELECT 'silver_departments' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM silver_departments
    UNION ALL BY NAME
    SELECT 'silver_products' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM silver_products
    UNION ALL BY NAME
    SELECT 'silver_orders' AS table_name, count(*) AS total_rows, count(COLUMNS('_id$'))
    FROM silver_orders
    UNION ALL BY NAME
    SELECT
        'silver_order_products_prior' AS table_name, count(*) AS total_rows, count(COLUMNS('_id$'))
    FROM silver_order_products_prior
)
SELECT table_name, name AS column_name, total_rows, value AS non_null_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)))
