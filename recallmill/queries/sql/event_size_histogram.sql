SELECT bucket_order, bucket, count(event_id) AS count, max(num_recalls) AS max_size
FROM {{size_buckets}} LEFT JOIN {{label_event_sizes}} USING (bucket_order, bucket) GROUP BY ALL
