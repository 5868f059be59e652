WITH raw_recalls AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY pull_id, load_order) AS record_seq, * FROM {{load_raw_pages}}
)
SELECT pull_id, file_name, page_index, cleaned.* EXCLUDE (record_seq)
FROM raw_recalls JOIN {{clean_recalls}} cleaned USING (record_seq)
