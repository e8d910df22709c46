-- The KPIs beside the spreadsheet's figures.
SELECT
    metric,
    value AS computed_value,
    sheet_value,
    value - sheet_value AS diff,
    CASE
        WHEN diff IS NULL THEN 'missing'
        WHEN abs(diff) <= 0.05 * abs(value) THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM kpi_summary
FULL JOIN (SELECT DISTINCT * FROM kpi_sheet WHERE metric IS NOT NULL) USING (metric)
