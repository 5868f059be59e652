WITH months AS (
    SELECT classification,
        unnest(generate_series(DATE '2004-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM {{severity_classes}}
)
SELECT classification, month_start,
    count(*) FILTER (recall_initiation_date BETWEEN month_start AND month_end) AS opened,
    count(*) FILTER (termination_date BETWEEN month_start AND month_end) AS closed,
    count(*) FILTER (
        recall_initiation_date <= month_end AND (termination_date <= month_end) IS NOT TRUE
    ) AS open_at_end
FROM (SELECT *, last_day(month_start) AS month_end FROM months)
LEFT JOIN {{tracked_recalls}} USING (classification) GROUP BY ALL
