SELECT *,
    bool_and(stop_reason NOT IN ('missing', 'error', 'cap')) OVER (PARTITION BY run_id) AS run_ok
FROM (
    SELECT run_id, range_year, count(*) FILTER (lands) AS pages,
        coalesce(sum(results) FILTER (lands), 0)::BIGINT AS records,
        any_value(stop) AS stop_reason, arg_max(file_name, step) FILTER (lands) AS last_file
    FROM {{walked_requests}} GROUP BY ALL
)
