-- The missing, unreadable and out-of-range numbers of kept orders.
WITH ranges (column_name, low, high, pattern) AS (
    SELECT *, if(name = 'order_dow', '[+-]?\d+', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    FROM (
        VALUES
            ('order_number', 1, 2147483647),
            ('order_dow', 0, 6),
            ('order_hour_of_day', 0, 23),
            ('days_since_prior_order', 0, 30)
    ) AS limits (name, low, high)
),
cells AS (
    FROM (FROM raw_orders WHERE COLUMNS('_id$') IS NOT NULL AND eval_set = 'prior')
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name
        IN (order_number, order_dow, order_hour_of_day, days_since_prior_order)
    )
),
numbers AS (
    SELECT *, if(
        regexp_full_match(raw_value, '\s*' || pattern || '\s*'),
        TRY_CAST(trunc(TRY_CAST(raw_value AS DOUBLE)) AS INTEGER),
        NULL
    ) AS number
    FROM (SELECT column_name, raw_value, count(*) AS row_count FROM cells GROUP BY ALL)
    JOIN ranges USING (column_name)
)
SELECT
    column_name,
    raw_value,
    CASE
        WHEN raw_value IS NULL THEN if(column_name = 'days_since_prior_order', NULL, 'missing')
        WHEN number IS NULL THEN 'unreadable'
        WHEN number NOT BETWEEN low AND high THEN 'out_of_range'
    END AS problem,
    row_count
FROM numbers
WHERE problem IS NOT NULL
