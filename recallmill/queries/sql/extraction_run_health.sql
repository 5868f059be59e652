WITH answers AS (
    SELECT *,
        http_status BETWEEN 200 AND 299
            AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS is_whole,
        try((body ->> '$.meta.results.total')::BIGINT) AS total
    FROM api_responses
),
requests AS (
    SELECT run_id, count(*) AS requests,
        count(*) FILTER ((is_whole OR http_status = 404) IS NOT TRUE) AS failed_requests,
        last(total ORDER BY response_id)
            FILTER (range_year IS NULL AND is_whole AND total IS NOT NULL) AS reported_total
    FROM answers GROUP BY ALL
),
landed AS (
    SELECT run_id, sum(records)::BIGINT AS landed_records,
        count(*) FILTER (stop_reason IN ('missing', 'error', 'cap')) AS incomplete_years
    FROM {{extract_recall_pages}} GROUP BY ALL
)
SELECT *, reported_total - landed_records AS shortfall FROM requests JOIN landed USING (run_id)
