-- Sold products by demand, in stock classes.
SELECT product_id, line_count, demand_rank, so_far / all_lines AS cumulative_share, CASE
    WHEN 100 * (so_far - line_count) < 80 * all_lines THEN 'A'
    WHEN 100 * (so_far - line_count) < 95 * all_lines THEN 'B'
    ELSE 'C'
END AS abc_class
FROM (
    SELECT
        product_id,
        count(*) AS line_count,
        row_number() OVER ranking AS demand_rank,
        sum(count(*)) OVER ranking AS so_far,
        sum(count(*)) OVER () AS all_lines
    FROM gold_fact_order_lines
    GROUP BY product_id
    WINDOW ranking AS (ORDER BY count(*) DESC, product_id)
)
