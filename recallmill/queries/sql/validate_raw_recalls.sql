WITH recalls AS (
    SELECT *, row_number() OVER (PARTITION BY recall_number ORDER BY record_seq) AS occurrence
    FROM {{recalls}}
),
problems(record_seq, problem) AS (
    SELECT record_seq, 'no_recall_number' FROM recalls WHERE recall_number IS NULL
    UNION ALL SELECT record_seq, 'repeated_recall_number'
    FROM recalls WHERE recall_number IS NOT NULL AND occurrence > 1
    UNION ALL SELECT record_seq, 'bad_event_id' FROM recalls WHERE event_id IS NULL
    UNION ALL SELECT record_seq, 'bad_status'
    FROM recalls WHERE (status IN ('Ongoing', 'Completed', 'Terminated')) IS NOT TRUE
    UNION ALL SELECT record_seq, 'bad_classification'
    FROM recalls WHERE (has_class OR classification = 'Not Yet Classified') IS NOT TRUE
    UNION ALL SELECT record_seq, 'no_initiation_date' FROM recalls WHERE year IS NULL
    UNION ALL SELECT record_seq, 'reported_before_initiation'
    FROM recalls WHERE report_date < recall_initiation_date
    UNION ALL SELECT record_seq, 'terminated_before_initiation' FROM recalls WHERE days < 0
    UNION ALL SELECT record_seq, 'terminated_without_date'
    FROM recalls WHERE status = 'Terminated' AND termination_date IS NULL
)
SELECT record_seq, problem, recall_number FROM problems JOIN raw_recalls USING (record_seq)
