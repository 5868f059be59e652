WITH records AS (FROM {{page_records}}),
known AS (SELECT column_name AS field FROM (DESCRIBE raw_recalls) WHERE field <> 'record_seq'),
fields AS (
    SELECT pull_id, unnest(json_keys(record)) AS field FROM records
    UNION SELECT pull_id, field FROM records, known
)
SELECT pull_id, field, field IN (FROM known) AS declared, count(kind) AS present,
    count(*) FILTER (kind = 'NULL') AS null_values, count(*) - count(kind) AS absent
FROM (
    SELECT pull_id, field, json_type(record, '/' || field) AS kind
    FROM fields JOIN records USING (pull_id)
)
GROUP BY pull_id, field
