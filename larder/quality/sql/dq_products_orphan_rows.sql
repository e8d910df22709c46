-- The products whose aisle is not among the cleaned aisles.
SELECT * EXCLUDE (department_id) FROM silver_products ANTI JOIN silver_aisles USING (aisle_id)
