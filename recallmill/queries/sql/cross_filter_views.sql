WITH tests AS (FROM {{selection_tests}})
SELECT selection_id, view_name, label, count(recall_number) AS recalls
FROM (
    SELECT *, 'map' AS view_name, state AS label FROM tests WHERE passes_categories
    UNION ALL SELECT *, 'reason', category FROM tests WHERE passes_states
    UNION ALL SELECT *, 'trend', year::VARCHAR FROM tests WHERE passes_states AND passes_categories
)
WHERE label IS NOT NULL GROUP BY ALL
