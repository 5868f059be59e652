WITH landed AS (FROM {{pages}}), listed AS (FROM {{listed_pages}})
SELECT pull_id, file_name, 'missing' AS problem, NULL::BIGINT AS records
FROM listed ANTI JOIN raw_pages USING (pull_id, file_name)
UNION ALL SELECT pull_id, file_name, 'unlisted', len(results)
FROM landed SEMI JOIN pull_manifests USING (pull_id) ANTI JOIN listed USING (pull_id, file_name)
UNION ALL SELECT pull_id, file_name, 'no_manifest', len(results)
FROM landed ANTI JOIN pull_manifests USING (pull_id)
UNION ALL SELECT pull_id, file_name, 'unreadable', NULL FROM landed WHERE results IS NULL
