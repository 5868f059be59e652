WITH loaded AS (FROM {{loaded_recalls}}), updated AS (FROM {{latest_updates}})
SELECT * EXCLUDE (update_id, seen_at),
    if(recall_number IN (SELECT recall_number FROM loaded), 'updated', 'inserted') AS outcome,
    update_id, seen_at
FROM updated
UNION ALL SELECT * EXCLUDE (record_seq, product_type, openfda), 'kept', NULL, NULL
FROM loaded ANTI JOIN updated USING (recall_number)
