SELECT selection_id, bucket_choice, record_seq,
    row_number() OVER (
        PARTITION BY selection_id, bucket_choice
        ORDER BY recall_initiation_date DESC NULLS LAST, recall_number NULLS LAST, record_seq
    ) AS ordinal,
    recall_number, recalling_firm, state, classification, reason_category, product_description,
    recall_initiation_date, status, event_id, num_recalls, callout
FROM (
    SELECT *, unnest(['none', '2–5', '100+']) AS bucket_choice
    FROM {{selection_tests}} LEFT JOIN {{label_event_sizes}} USING (event_id)
)
WHERE passes_states AND passes_categories AND if(bucket_choice = 'none', chooses, bucket = bucket_choice)
