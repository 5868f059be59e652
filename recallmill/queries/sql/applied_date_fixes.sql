WITH corrections AS (WITH raw_recalls AS (FROM date_corrections) FROM {{parsed_records}})
SELECT recall_number, record_seq,
    r.recall_initiation_date AS old_date, c.recall_initiation_date AS new_date,
    CASE WHEN record_seq IS NULL THEN 'unmatched' WHEN old_date = new_date THEN 'unchanged'
        ELSE 'changed' END AS outcome,
    CASE WHEN coalesce(day_report, day_center_classification) IS NOT NULL
        THEN c.day_recall_initiation IS NOT NULL
            AND (c.day_recall_initiation > day_report) IS NOT TRUE
            AND (c.day_recall_initiation > day_center_classification) IS NOT TRUE END AS supported,
    evidence
FROM corrections c LEFT JOIN {{parsed_records}} r USING (recall_number)
