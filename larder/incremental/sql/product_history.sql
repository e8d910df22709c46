-- Every version of each product with its period of validity.
WITH states AS (
    SELECT
        product_id,
        [product_name, aisle_id, department_id] AS state,
        NULL::TIMESTAMPTZ AS valid_from
    FROM silver_products
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name, aisle_id NULLS FIRST, department_id NULLS FIRST
    )
    UNION ALL
    SELECT
        product_id,
        CASE WHEN change_type <> 'delete' AND product_name IS NOT NULL
            THEN [product_name, aisle_id, department_id] END,
        changed_at
    FROM product_feed
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    product_id,
    state[1] AS product_name,
    state[2] AS aisle_id,
    state[3] AS department_id,
    valid_from AT TIME ZONE 'UTC' AS valid_from,
    lead(turns.valid_from AT TIME ZONE 'UTC')
        OVER (PARTITION BY product_id ORDER BY turns.valid_from NULLS FIRST) AS valid_to
FROM turns
QUALIFY state IS NOT NULL
