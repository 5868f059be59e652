WITH recalls AS (FROM {{clean_recalls}}),
texts AS (
    SELECT * EXCLUDE (
        event_id, recall_initiation_date, center_classification_date, report_date, termination_date
    )
    FROM recalls
),
nulled AS (
    SELECT record_seq,
        CASE WHEN NOT list_contains(tokens, COLUMNS(texts.* EXCLUDE (record_seq)))
            THEN COLUMNS(texts.* EXCLUDE (record_seq)) END
    FROM texts, (SELECT coalesce(list(token), []) AS tokens FROM missing_tokens)
)
SELECT record_seq, nulled.recall_number, event_id, nulled.* EXCLUDE (record_seq, recall_number),
    recall_initiation_date, center_classification_date, report_date, termination_date
FROM nulled JOIN recalls USING (record_seq)
