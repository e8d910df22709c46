-- Both cleaned lookups in one list.
SELECT 'silver_aisles' AS table_name, aisle_id AS id, aisle AS label FROM silver_aisles
UNION ALL
SELECT 'silver_departments', department_id, department FROM silver_departments
