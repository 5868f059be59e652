SELECT (SELECT count(*) FROM raw_recalls) AS input_recall_rows,
    count(*) AS output_event_rows,
    count(*) FILTER (distinct_classifications > 1) AS events_with_multiple_classifications,
    count(*) FILTER (distinct_reason_categories > 1) AS events_with_multiple_reason_categories,
    count(*) FILTER (status IS DISTINCT FROM 'Terminated') AS events_not_fully_terminated,
    count(*) FILTER (status = 'Terminated' AND event_termination_date IS NULL)
        AS events_terminated_but_missing_termination_date,
    max(num_recalls) AS max_recalls_in_a_single_event
FROM {{build_recall_events}}
