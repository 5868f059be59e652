WITH raw AS (SELECT * EXCLUDE (record_seq) FROM raw_recalls),
states AS (SELECT state, count(*) AS n FROM raw GROUP BY ALL)
SELECT 'rows' AS section, '*' AS column_name, NULL::VARCHAR AS value, count(*) AS n FROM raw
UNION ALL SELECT 'nulls', name, NULL, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw) ON COLUMNS(*))
UNION ALL SELECT 'empty', name, NULL, value
FROM (UNPIVOT (SELECT count(CASE WHEN COLUMNS('_date$') = '' THEN 1 END) FROM raw) ON COLUMNS(*))
UNION ALL SELECT 'duplicates', 'recall_number', NULL, count(*) - count(DISTINCT [recall_number])
FROM raw
UNION ALL SELECT 'duplicates', 'event_id', NULL, count(*) - count(DISTINCT [event_id]) FROM raw
UNION ALL SELECT 'values', name, value, count(*)
FROM raw UNPIVOT INCLUDE NULLS (
    value FOR name IN (classification, status, product_type, voluntary_mandated, country)
)
GROUP BY ALL
UNION ALL (SELECT 'top_states', 'state', * FROM states ORDER BY n DESC, state NULLS LAST LIMIT 20)
UNION ALL SELECT 'odd_states', 'state', * FROM states WHERE length(state) IS DISTINCT FROM 2
UNION ALL SELECT 'malformed', 'recall_initiation_date', NULL, count(*)
FROM {{malformed_initiation_dates}}
