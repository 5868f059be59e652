WITH recalls AS (FROM {{recalls}}),
by_recall AS (
    SELECT category, count(*) AS recalls, count(*) FILTER (class_i) AS class_i_recalls
    FROM recalls GROUP BY ALL
),
by_event AS (
    SELECT category, count(event_id) AS events,
        coalesce(sum(num_recalls), 0)::BIGINT AS event_recalls, avg(num_recalls) AS mean_event_size
    FROM (SELECT DISTINCT category, event_id FROM recalls)
    LEFT JOIN {{build_recall_events}} USING (event_id) GROUP BY ALL
)
FROM by_recall JOIN by_event USING (category)
