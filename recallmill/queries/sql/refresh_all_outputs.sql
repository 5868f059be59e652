WITH latest AS (
    SELECT pull_id FROM pull_manifests
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY pulled_at DESC, pull_id DESC) = 1
),
raw_recalls AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY pull_id, load_order) AS record_seq, *
    FROM {{load_raw_pages}} JOIN latest USING (pull_id)
)
FROM {{build_dashboard_payload}}
