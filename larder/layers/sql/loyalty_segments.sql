-- The loyalty segments by number of orders.
FROM (
    VALUES
        (1, 2, 'First-time (1–2)', 0, 'First-time customers with only 1–2 orders'),
        (3, 5, 'New (3–5)', 1, 'Customers starting to repeat purchases'),
        (6, 10, 'Growing (6–10)', 2, 'Customers becoming loyal with consistent ordering'),
        (11, 20, 'Regular (11–20)', 3, 'Highly engaged customers with frequent purchases'),
        (21, 9223372036854775807, 'Power Users (20+)', 4,
            'Top customers with very high order activity')
) AS segments (low, high, Customer_Segment, segment_sort, segment_description)
