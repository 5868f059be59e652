SELECT kind, count(record_seq) AS recalls, count(DISTINCT state) AS distinct_values,
    count(record_seq) FILTER (country IS DISTINCT FROM 'United States') AS outside_us
FROM (SELECT unnest(['valid_code', 'blank', 'other_text']) AS kind)
LEFT JOIN (
    SELECT *, CASE WHEN state IN (SELECT state_code FROM state_codes) THEN 'valid_code'
        WHEN coalesce(state, '') IN ('', 'N/A') THEN 'blank' ELSE 'other_text' END AS kind
    FROM raw_recalls
) USING (kind)
GROUP BY ALL
