-- Each segment's share of 5,000 places, filled in the seeded hash order.
SELECT user_id, Customer_Segment AS customer_segment, members / places AS weight
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY segment_sort) AS members,
        least(members, ceil(5000 * members / count(*) OVER ())) AS places,
        row_number() OVER (PARTITION BY segment_sort ORDER BY md5(user_id || '42'), user_id) AS turn
    FROM gold_dim_customers
)
WHERE turn <= places
