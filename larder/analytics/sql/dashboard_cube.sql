-- The dashboard's figures at all eight levels.
SELECT
    department_name,
    Customer_Segment AS customer_segment,
    order_day,
    count(*) AS line_count,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS total_customers,
    100 * avg(reordered) AS reorder_rate
FROM named_lines
JOIN gold_dim_customers USING (user_id)
GROUP BY CUBE (department_name, Customer_Segment, order_day)
HAVING line_count > 0
