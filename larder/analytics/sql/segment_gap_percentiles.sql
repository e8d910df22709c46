-- Exact percentiles of the days between orders per segment.
SELECT
    Customer_Segment AS customer_segment,
    count(*) AS gap_count,
    avg(gap) AS mean_days,
    min(gap) FILTER (100 * place >= 25 * gaps) AS p25_days,
    min(gap) FILTER (100 * place >= 50 * gaps) AS p50_days,
    min(gap) FILTER (100 * place >= 75 * gaps) AS p75_days,
    min(gap) FILTER (100 * place >= 90 * gaps) AS p90_days
FROM (
    SELECT
        Customer_Segment,
        days_since_prior_order AS gap,
        row_number() OVER (PARTITION BY segment_sort ORDER BY days_since_prior_order) AS place,
        count(*) OVER (PARTITION BY segment_sort) AS gaps
    FROM silver_orders
    JOIN gold_dim_customers USING (user_id)
    WHERE gap IS NOT NULL
)
GROUP BY ALL
