-- What carries over from one visit to the next.
SELECT
    user_id,
    count(*) AS step_count,
    sum(in_both)::BIGINT AS kept,
    sum(len(later) - in_both)::BIGINT AS added,
    sum(len(earlier) - in_both)::BIGINT AS dropped,
    avg(in_both / (len(earlier) + len(later) - in_both)) AS avg_overlap
FROM (SELECT *, len(list_intersect(earlier, later)) AS in_both FROM consecutive_visits)
GROUP BY ALL
