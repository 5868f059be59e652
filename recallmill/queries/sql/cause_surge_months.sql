WITH dated AS (
    SELECT event_id, reason_category_primary AS category,
        date_trunc('month', first_recall_initiation_date)::DATE AS month_start
    FROM {{build_recall_events}}
    WHERE first_recall_initiation_date BETWEEN DATE '2004-01-01' AND DATE '2026-06-30'
),
months AS (
    SELECT unnest(generate_series(DATE '2004-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE
        AS month_start
),
counts AS (
    SELECT category, month_start, count(event_id) AS events
    FROM (FROM (SELECT DISTINCT category FROM dated), months)
    LEFT JOIN dated USING (category, month_start) GROUP BY ALL
),
baselines AS (
    SELECT *, list(events) OVER (
        PARTITION BY category ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM counts
)
SELECT category, month_start, events, list_avg(earlier) AS baseline_mean,
    list_stddev_samp(earlier) AS baseline_sd, events - baseline_mean > 3 * baseline_sd + 1e-9 AS is_surge
FROM baselines WHERE month_start >= DATE '2005-01-01'
