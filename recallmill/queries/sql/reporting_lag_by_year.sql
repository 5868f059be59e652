WITH waits AS (
    SELECT year, classification, unnest(['classified', 'reported']) AS milestone,
        unnest([center_classification_date, report_date]) - recall_initiation_date AS waited
    FROM {{recalls}} WHERE has_class
)
SELECT year, classification, milestone, count(days) AS n, quantile_cont(days, 0.25) AS q1,
    quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3,
    count(*) - count(days) AS negative_lags, (year BETWEEN 2004 AND 2026) IS TRUE AS plausible_year
FROM (SELECT *, CASE WHEN waited >= 0 THEN waited END AS days FROM waits WHERE waited IS NOT NULL)
GROUP BY ALL
