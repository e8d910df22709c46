-- Products with the names of their aisle and department.
SELECT
    product_id,
    product_name,
    ifnull(aisle, 'Unknown') AS aisle_name,
    ifnull(department, 'Unknown') AS department_name
FROM silver_products
LEFT JOIN silver_aisles USING (aisle_id)
LEFT JOIN silver_departments USING (department_id)
