-- The 5,000 customers that come first in the seeded hash order.
SELECT user_id, Customer_Segment AS customer_segment, segment_sort, segment_description
FROM gold_dim_customers
QUALIFY row_number() OVER (ORDER BY md5(user_id || '42'), user_id) <= 5000
