WITH counts AS (
    SELECT pull_id, count(arrived) AS arrived_pages, count(listed) AS listed_names,
        count(listed) FILTER (arrived IS NULL) AS awaited_names, count(source_url) > 0 AS finished
    FROM (SELECT pull_id, file_name, true AS arrived FROM {{pages}})
    FULL JOIN (SELECT *, true AS listed FROM {{listed_pages}}) USING (pull_id, file_name)
    FULL JOIN pull_manifests USING (pull_id)
    GROUP BY ALL
)
SELECT pull_id, arrived_pages,
    CASE WHEN finished THEN listed_names END AS listed_pages,
    CASE WHEN finished THEN awaited_names END AS awaited_pages,
    CASE WHEN NOT finished THEN 'no_manifest' WHEN awaited_names = 0 THEN 'complete' ELSE 'waiting' END
        AS pull_state
FROM counts
