WITH records AS (
    SELECT *, CASE WHEN (recall_number NOT IN (FROM missing_tokens)) IS NOT TRUE THEN record_seq END
            AS alone,
        [UNPACK(COLUMNS(* EXCLUDE (record_seq, product_type, openfda)))] AS content
    FROM raw_recalls
)
SELECT record_seq, recall_number, event_id, status, classification, termination_date,
    count(*) OVER recall AS copies, count(DISTINCT content) OVER recall AS versions
FROM records WINDOW recall AS (PARTITION BY recall_number, alone)
QUALIFY record_seq = max(record_seq) OVER recall
