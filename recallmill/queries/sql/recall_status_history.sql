WITH observations AS (
    SELECT recall_number, seen_at, status, classification FROM recall_updates
    WHERE recall_number NOT IN (FROM missing_tokens)
    QUALIFY row_number() OVER (PARTITION BY recall_number, seen_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT recall_number, NULL, status, classification FROM {{loaded_recalls}}
),
starts AS (
    FROM observations WINDOW course AS (PARTITION BY recall_number ORDER BY seen_at NULLS FIRST)
    QUALIFY [status, classification] IS DISTINCT FROM lag([status, classification]) OVER course
)
SELECT recall_number, (row_number() OVER course)::INT AS version, status, classification,
    seen_at AS valid_from, lead(seen_at) OVER course AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW course AS (PARTITION BY recall_number ORDER BY seen_at NULLS FIRST)
