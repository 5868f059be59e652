WITH selected AS (
    SELECT DISTINCT selection_id, event_id, num_recalls, bucket_order
    FROM {{selection_tests}} JOIN {{label_event_sizes}} USING (event_id)
    WHERE passes_states AND passes_categories
)
SELECT selection_id, bucket_order, bucket, count(event_id) AS events, max(num_recalls) AS max_size
FROM (FROM saved_selections, {{size_buckets}}) LEFT JOIN selected USING (selection_id, bucket_order)
GROUP BY ALL
