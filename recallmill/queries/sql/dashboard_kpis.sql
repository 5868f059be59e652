WITH events AS (FROM {{build_recall_events}})
SELECT count(*) AS total_recalls,
    (SELECT count(*) FROM events) AS total_events,
    round_even(count(*) FILTER (class_i) / nullif(count(*), 0) * 100 * 10, 0) / 10 AS pct_class_i,
    min(recall_initiation_date) AS date_min,
    max(recall_initiation_date) AS date_max,
    count(*) FILTER (classification = 'Not Yet Classified') AS not_yet_classified_count,
    (SELECT max(num_recalls) FROM events) AS max_event_size
FROM {{recalls}}
