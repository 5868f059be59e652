-- The last loaded record of each recall.
FROM raw_recalls WHERE recall_number NOT IN (FROM missing_tokens)
QUALIFY record_seq = max(record_seq) OVER (PARTITION BY recall_number)
