SELECT event_id, num_recalls, status, classification_primary,
    first_recall_initiation_date, event_termination_date
FROM {{build_recall_events}}
