WITH suspects AS (
    SELECT *, recall_initiation_date AS raw_date
    FROM {{parsed_records}} ANTI JOIN date_corrections USING (recall_number)
    WHERE regexp_full_match(raw_date, '[0-9]{8}')
        AND (year(day_recall_initiation) BETWEEN 2004 AND 2026) IS NOT TRUE
),
candidates AS (
    SELECT *, raw_date[:i - 1] || raw_date[i + 1] || raw_date[i] || raw_date[i + 2:] AS swapped
    FROM suspects, range(1, 8) places(i)
),
fitting AS (
    SELECT DISTINCT record_seq, try_strptime(swapped, '%Y%m%d')::DATE AS day FROM candidates
    WHERE swapped >= '0001' AND day_report - day BETWEEN 0 AND 365
        AND (day > day_center_classification) IS NOT TRUE
)
SELECT record_seq, recall_number, raw_date, count(day)::INT AS fits,
    CASE WHEN count(day) = 1 THEN min(day) END AS suggested_date
FROM suspects LEFT JOIN fitting USING (record_seq) GROUP BY ALL
