-- The rows that each check flags in each silver table.
WITH checked (source, check_name, checked_rows, flagged_rows) AS (
    SELECT source, 'row_count', bronze_count, bronze_count - silver_count FROM dq_row_counts
    UNION ALL
    SELECT source, 'duplicates', silver_count, (
        SELECT coalesce(sum(cnt), 0)::BIGINT FROM dq_duplicate_keys
        WHERE table_name = 'silver_' || source
    )
    FROM dq_row_counts
    UNION ALL
    SELECT source, 'nulls', silver_count, 0 FROM dq_row_counts WHERE source <> 'products'
    UNION ALL
    SELECT 'products', 'nulls', count(*), count(*) - count(aisle_id || department_id)
    FROM silver_products
    UNION ALL
    SELECT 'products', 'orphans', count(*), (SELECT count(*) FROM dq_products_orphan_rows)
    FROM silver_products
    UNION ALL
    SELECT 'order_products_prior', 'values', count(*), count(*) - count(*) FILTER (reordered IN (0, 1))
    FROM silver_order_products_prior
)
SELECT
    'silver_' || source AS table_name, check_name, checked_rows, flagged_rows,
    if(flagged_rows = 0, 'ok', 'finding') AS status
FROM checked
