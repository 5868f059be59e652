SELECT record_seq, event_id, count(recall_number) OVER (PARTITION BY event_id) AS num_recalls,
    recall_number, recalling_firm, state, classification, reason_category, product_description,
    recall_initiation_date, status
FROM {{recalls}} WHERE event_id IS NOT NULL QUALIFY num_recalls >= 21
