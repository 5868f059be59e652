SELECT status, classification, count(*) AS recalls, max(seen_at) AS latest_seen_at
FROM (
    SELECT seen_at, CASE WHEN status NOT IN (FROM missing_tokens) THEN status END AS status,
        CASE WHEN classification NOT IN (FROM missing_tokens) THEN classification END AS classification
    FROM {{latest_updates}}
)
GROUP BY ALL
