SELECT record_seq, recall_number, recall_initiation_date, recalling_firm, product_description
FROM raw_recalls WHERE length(recall_initiation_date) IS DISTINCT FROM 8
