WITH corrections AS (WITH raw_recalls AS (FROM date_corrections) FROM {{parsed_records}})
SELECT record_seq, recall_number, r.recall_initiation_date AS raw_date,
    CASE WHEN r.day_recall_initiation < DATE '2004-01-01' THEN 'before'
        WHEN r.day_recall_initiation > DATE '2026-12-31' THEN 'after'
        WHEN r.day_recall_initiation IS NULL THEN 'undated' END AS side,
    c.day_recall_initiation AS corrected_date,
    (year(corrected_date) BETWEEN 2004 AND 2026) IS TRUE AS recovered
FROM {{parsed_records}} r LEFT JOIN corrections c USING (recall_number) WHERE side IS NOT NULL
