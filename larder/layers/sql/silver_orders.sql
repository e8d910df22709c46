-- The order history with parsed numbers and labels.
WITH cycles (low, high, label, tooltip) AS (
    VALUES
        (NULL, NULL, 'First order', 'No prior order'),
        (0, 3, '0-3 days', 'Immediate reorder'),
        (4, 7, '4-7 days', 'Weekly cycle'),
        (8, 14, '8-14 days', 'Bi-weekly'),
        (15, 21, '15-21 days', 'Occasional'),
        (22, 30, '22-30 days', 'Monthly')
),
parsed AS (
    SELECT
        order_id,
        user_id,
        order_dow,
        TRY_CAST(regexp_extract(order_dow, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS day_number,
        TRY_CAST(trunc(TRY_CAST(regexp_extract(
            COLUMNS('order_number|days_since_prior_order|order_hour_of_day'),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$',
            1
        ) AS DOUBLE)) AS INTEGER)
    FROM raw_orders
    WHERE COLUMNS(['order_id', 'user_id']) IS NOT NULL AND eval_set = 'prior'
)
SELECT
    order_id,
    user_id,
    order_number,
    days_since_prior_order,
    label AS reorder_cycle,
    tooltip AS reorder_tooltip,
    order_dow,
    -- 1 January 2023 was a Sunday.
    if(day_number BETWEEN 0 AND 6, strftime(DATE '2023-01-01' + day_number, '%a'), 'Unknown')
        AS order_day,
    order_hour_of_day,
    if(
        order_hour_of_day BETWEEN 0 AND 23,
        strftime(DATE '2023-01-01' + to_hours(order_hour_of_day), '%-I %p'),
        'Unknown'
    ) AS order_hour_am_pm
FROM parsed
LEFT JOIN cycles
    ON days_since_prior_order BETWEEN low AND high
    OR (days_since_prior_order IS NULL AND low IS NULL)
