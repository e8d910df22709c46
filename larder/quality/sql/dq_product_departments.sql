-- The product rows whose department is unknown, or is not the usual one of their aisle.
WITH usual AS (
    SELECT aisle_id, department_id AS usual_department_id
    FROM silver_products
    SEMI JOIN silver_aisles USING (aisle_id)
    SEMI JOIN silver_departments USING (department_id)
    GROUP BY aisle_id, department_id
    QUALIFY row_number() OVER (PARTITION BY aisle_id ORDER BY count(*) DESC, department_id) = 1
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM silver_departments WHERE department_id = product.department_id)
        THEN 'unknown_department'
    WHEN department_id <> usual_department_id THEN 'other_department'
END AS problem
FROM silver_products AS product
LEFT JOIN usual USING (aisle_id)
WHERE problem IS NOT NULL
