SELECT record_seq, recall_number, r.status, classification,
    class_i::INT AS is_class_i, severity_score, days AS days_to_termination, event_id,
    num_recalls AS event_num_recalls,
    e.status AS event_status,
    classification_primary AS event_classification,
    reason_category_primary AS event_reason_category,
    event_termination_date
FROM {{recalls}} r LEFT JOIN {{build_recall_events}} e USING (event_id)
