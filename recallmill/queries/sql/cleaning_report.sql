WITH recalls AS (FROM {{clean_recalls}})
SELECT 'input_rows' AS metric, '' AS item, count(*) AS n FROM raw_recalls
UNION ALL SELECT 'output_rows', '', count(*) FROM recalls
UNION ALL SELECT 'reason_category_counts', reason_category, count(*) FROM recalls GROUP BY ALL
UNION ALL SELECT 'state_nulled_count', '', count(*) FROM recalls WHERE state IS NULL
UNION ALL SELECT 'null_date_counts_after_parse', name, value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('_date$')) FROM recalls) ON COLUMNS(*))
UNION ALL SELECT 'known_fixes_applied', '', count(*)
FROM raw_recalls JOIN date_corrections USING (recall_number)
