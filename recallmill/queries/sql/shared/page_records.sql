-- Each result of each readable page, as JSON.
SELECT pull_id, file_name, year,
    (generate_subscripts(results, 1) - 1)::INT AS page_index, unnest(results) AS record
FROM {{pages}}
