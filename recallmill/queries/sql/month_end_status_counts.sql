WITH periods AS (
    SELECT valid_from, valid_to,
        CASE WHEN status NOT IN (FROM missing_tokens) THEN status END AS status,
        CASE WHEN classification NOT IN (FROM missing_tokens) THEN classification END AS classification
    FROM {{recall_status_history}}
),
months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(seen_at)), max(seen_at), INTERVAL 1 MONTH)
    )) AS month_end
    FROM recall_updates
)
SELECT month_end, status, classification, count(*) AS recalls
FROM months JOIN periods
    ON (valid_from::DATE > month_end) IS NOT TRUE AND (valid_to::DATE <= month_end) IS NOT TRUE
GROUP BY ALL
