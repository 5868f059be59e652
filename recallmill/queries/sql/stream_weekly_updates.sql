WITH raw_recalls AS (SELECT DISTINCT * FROM recall_updates)
SELECT date_trunc('week', seen_at)::DATE AS week_start, category, count(*) AS updates,
    count(*) FILTER (classification = 'Class I') AS class_i_updates,
    count(*) FILTER (status = 'Terminated') AS terminated_updates
FROM {{categorized_records}} GROUP BY ALL
