-- The ten best-selling names of every department.
SELECT
    department_name,
    (row_number() OVER (department ORDER BY count(*) DESC, product_name))::INTEGER AS place,
    product_name,
    count(*) AS line_count,
    count(*) / sum(count(*)) OVER department AS department_share
FROM named_lines
GROUP BY department_name, product_name
WINDOW department AS (PARTITION BY department_name)
QUALIFY place <= 10
