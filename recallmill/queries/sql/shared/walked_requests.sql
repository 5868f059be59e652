-- The requests that paging through each run's years makes, up to the first with a reason to stop.
WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, range_year, page_skip ORDER BY response_id DESC) = 1
),
requests AS (
    SELECT run_id, range_year::INT AS range_year, step, page_limit AS size,
        step * coalesce(page_limit, 1) AS page_skip
    FROM (
        FROM (SELECT DISTINCT run_id FROM api_responses),
            range(2004, 2027) years(range_year), range(26) steps(step)
    )
    LEFT JOIN (FROM answers WHERE page_skip = 0) USING (run_id, range_year)
),
steps AS (
    SELECT requests.*, coalesce(json_array_length(parsed, '$.results'), 0)::BIGINT AS results,
        printf('%d_page_%06d.json', range_year, page_skip) AS file_name,
        CASE WHEN response_id IS NULL THEN 'missing'
            WHEN http_status = 404 THEN 'not_found'
            WHEN (http_status BETWEEN 200 AND 299 AND json_type(parsed) = 'OBJECT') IS NOT TRUE
                THEN 'error'
            WHEN results = 0 THEN 'empty'
            WHEN results < size THEN 'short'
            WHEN step = 25 THEN 'cap' END AS stop
    FROM requests LEFT JOIN answers USING (run_id, range_year, page_skip)
)
SELECT *, stop IS NULL OR stop IN ('short', 'cap') AS lands FROM steps
QUALIFY step <= min(step) FILTER (stop IS NOT NULL) OVER (PARTITION BY run_id, range_year)
