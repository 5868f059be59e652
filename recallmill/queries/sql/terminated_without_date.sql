SELECT event_id,
    if(bool_or(status IS DISTINCT FROM 'Terminated'), 'unknown_status', 'no_date') AS gap,
    count(recall_number) AS num_recalls,
    any_value(recalling_firm ORDER BY record_seq) AS recalling_firm
FROM {{recalls}} WHERE event_id IS NOT NULL GROUP BY event_id
HAVING bool_or(status = 'Terminated') AND NOT bool_or(status IN ('Ongoing', 'Completed'))
    AND (gap = 'unknown_status' OR count(termination_date) = 0)
