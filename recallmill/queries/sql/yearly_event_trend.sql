SELECT year(first_recall_initiation_date)::INT AS year, classification_primary,
    count(*) AS events,
    sum(num_recalls)::BIGINT AS recalls,
    count(event_termination_date) AS closed_events,
    median(event_termination_date - first_recall_initiation_date) AS median_days
FROM {{build_recall_events}} GROUP BY ALL
