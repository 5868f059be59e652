WITH merged AS MATERIALIZED (FROM {{upsert_recall_updates}})
FROM (
    WITH raw_recalls AS (SELECT recall_number AS record_seq, * FROM merged),
    pull_manifests AS (SELECT seen_at::DATE::VARCHAR AS pulled_at FROM recall_updates)
    FROM {{build_dashboard_payload}}
)
