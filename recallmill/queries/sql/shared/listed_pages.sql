-- The file names that each manifest lists.
SELECT DISTINCT pull_id, string_split(path, '/')[-1] AS file_name
FROM pull_manifests, unnest(pull_manifests.pages) AS listed(path) WHERE path IS NOT NULL
