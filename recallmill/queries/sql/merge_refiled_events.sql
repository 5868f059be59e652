WITH RECURSIVE filings AS MATERIALIZED (
    SELECT DISTINCT event_id::BIGINT AS event_id,
        CASE WHEN recall_number NOT IN (FROM missing_tokens) THEN recall_number END AS recall
    FROM (FROM raw_recalls UNION ALL BY NAME FROM recall_updates)
    WHERE regexp_full_match(event_id, '[0-9]{1,18}')
),
links AS MATERIALIZED (
    SELECT DISTINCT a.event_id AS one, b.event_id AS other FROM filings a JOIN filings b USING (recall)
),
reach(event_id, reached) AS (
    SELECT event_id, event_id FROM filings
    UNION SELECT event_id, other FROM reach JOIN links ON one = reached
),
members AS (SELECT event_id, min(reached) AS incident_id FROM reach GROUP BY ALL)
FROM members JOIN (
    SELECT incident_id, count(DISTINCT event_id) AS incident_events,
        count(DISTINCT recall) AS incident_recalls
    FROM members JOIN filings USING (event_id) GROUP BY ALL
) USING (incident_id)
