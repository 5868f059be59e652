SELECT selection_id, record_seq,
    row_number() OVER (
        PARTITION BY selection_id
        ORDER BY recall_initiation_date DESC NULLS LAST, recall_number NULLS LAST, record_seq
    ) AS ordinal,
    recall_number, recalling_firm, state, classification, reason_category, product_description,
    recall_initiation_date, status
FROM {{selection_tests}} WHERE chooses AND passes_states AND passes_categories
