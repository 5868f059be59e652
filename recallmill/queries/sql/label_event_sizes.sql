SELECT *,
    CASE WHEN is_largest
        THEN '⚠ Largest recall event in the dataset — ' || num_recalls || ' recalls' END AS callout
FROM (
    SELECT event_id, num_recalls, bucket_order, bucket,
        num_recalls = max(num_recalls) OVER () AS is_largest
    FROM {{build_recall_events}}
    JOIN {{size_buckets}} ON if(num_recalls = 0, 2, num_recalls) BETWEEN smallest AND largest
)
