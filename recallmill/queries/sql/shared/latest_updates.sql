-- The newest update of each recall.
FROM recall_updates WHERE recall_number NOT IN (FROM missing_tokens)
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY seen_at DESC, update_id DESC) = 1
