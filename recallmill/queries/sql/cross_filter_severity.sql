WITH tests AS (FROM {{selection_tests}})
FROM (
    SELECT selection_id, 'map' AS view_name, state AS label,
        unnest(['Recall Count', '% Class I (Most Severe)', 'Avg Severity Score']) AS series,
        unnest([count(recall_number)::DOUBLE, avg(class_i::INT), avg(severity_score)]) AS value
    FROM tests WHERE passes_categories GROUP BY selection_id, state
    UNION ALL SELECT selection_id, 'reason', category, classification, count(recall_number)
    FROM tests WHERE passes_states GROUP BY ALL
    UNION ALL SELECT selection_id, 'trend', year::VARCHAR, classification, count(recall_number)
    FROM tests WHERE passes_states AND passes_categories GROUP BY ALL
)
WHERE label IS NOT NULL
