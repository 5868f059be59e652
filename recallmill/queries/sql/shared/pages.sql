-- Each file that is named like a page, with its year and its results, which are null if unreadable.
SELECT pull_id, file_name,
    CASE WHEN regexp_matches(file_name, '^[0-9]{4}_page_') THEN file_name[:4]::INT END AS year,
    CASE WHEN json_type(parsed, '$.results') = 'ARRAY' THEN json_extract(parsed, '$.results[*]') END
        AS results
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM raw_pages)
WHERE file_name GLOB '*_page_*.json'
