-- The number of products whose aisle is not among the cleaned aisles.
SELECT count(*) AS invalid_aisles FROM dq_products_orphan_rows
