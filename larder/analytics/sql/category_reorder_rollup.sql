-- Demand per aisle, per department and overall.
WITH levels AS (
    SELECT
        CASE grouping(department_name, aisle_name)
            WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' ELSE 'total'
        END AS level,
        department_name,
        aisle_name,
        count(*) AS line_count,
        count(DISTINCT product_id) AS products_sold,
        100 * avg(reordered) AS reorder_rate
    FROM named_lines
    GROUP BY ROLLUP (department_name, aisle_name)
    HAVING line_count > 0
)
SELECT child.*, child.line_count / parent.line_count AS share_of_parent
FROM levels AS child
JOIN levels AS parent ON if(
    child.level = 'aisle',
    parent.level = 'department' AND parent.department_name = child.department_name,
    parent.level = 'total'
)
