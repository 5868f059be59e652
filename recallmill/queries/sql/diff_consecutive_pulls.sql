WITH pairs AS (
    SELECT pull_id,
        lag(pull_id) OVER (PARTITION BY source_url ORDER BY pulled_at, pull_id) AS previous_pull_id
    FROM pull_manifests QUALIFY previous_pull_id IS NOT NULL
),
last_records AS (
    SELECT * EXCLUDE (file_name, page_index, load_order) FROM {{load_raw_pages}}
    WHERE recall_number NOT IN (FROM missing_tokens)
    QUALIFY row_number() OVER (PARTITION BY pull_id, recall_number ORDER BY load_order DESC) = 1
),
contents AS (SELECT pull_id AS held_by, recall_number, to_json(r) AS content FROM last_records r),
compared AS (
    SELECT pull_id, recall_number, previous_pull_id,
        CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
        [
            name FOR name IN list_sort(json_keys(later.content)) IF name <> 'pull_id'
                AND (earlier.content ->> name) IS DISTINCT FROM (later.content ->> name)
        ] AS differing
    FROM (FROM pairs JOIN contents ON held_by = previous_pull_id) earlier
    FULL JOIN (FROM pairs JOIN contents ON held_by = pull_id) later
    USING (pull_id, previous_pull_id, recall_number)
)
SELECT * EXCLUDE (differing),
    CASE WHEN outcome = 'changed' THEN array_to_string(differing, ',') END AS changed_fields
FROM compared WHERE outcome <> 'changed' OR len(differing) > 0
