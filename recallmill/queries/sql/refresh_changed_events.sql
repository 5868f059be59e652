WITH loaded AS (SELECT * EXCLUDE (record_seq) FROM {{loaded_recalls}}),
merged AS (FROM {{upsert_recall_updates}}),
earlier AS (
    WITH raw_recalls AS (SELECT recall_number AS record_seq, * FROM loaded)
    FROM {{build_recall_events}}
),
later AS (
    WITH raw_recalls AS (SELECT recall_number AS record_seq, * FROM merged)
    FROM {{build_recall_events}}
)
SELECT event_id, if(event_id IN (SELECT event_id FROM earlier), 'changed', 'added') AS outcome,
    * EXCLUDE (event_id)
FROM (FROM later EXCEPT FROM earlier)
UNION ALL BY NAME SELECT event_id, 'removed' AS outcome FROM earlier ANTI JOIN later USING (event_id)
