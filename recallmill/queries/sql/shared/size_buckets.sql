-- The size buckets with their inclusive bounds. Size 0 is to be looked up as size 2.
FROM (VALUES
    (1, '1 (single recall)', 1, 1),
    (2, '2–5', 2, 5),
    (3, '6–20', 6, 20),
    (4, '21–100', 21, 100),
    (5, '100+', 101, 9223372036854775807)
) buckets(bucket_order, bucket, smallest, largest)
