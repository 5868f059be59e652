WITH recalls AS (SELECT list(COLUMNS(* EXCLUDE (record_seq))) FROM {{recalls_csv_handoff}}),
events AS (SELECT list(COLUMNS(*)) FROM {{build_recall_events}}),
described(table_name, columns) AS (
    SELECT 'recalls', [UNPACK(COLUMNS(*))] FROM (
        SELECT {name: trim(alias(COLUMNS(*))), kind: typeof(COLUMNS(*)), cells: COLUMNS(*)::VARCHAR[]}
        FROM recalls
    )
    UNION ALL SELECT 'events', [UNPACK(COLUMNS(*))] FROM (
        SELECT {name: trim(alias(COLUMNS(*))), kind: typeof(COLUMNS(*)), cells: COLUMNS(*)::VARCHAR[]}
        FROM events
    )
)
SELECT table_name, c.name AS column_name, place::INT AS column_order,
    CASE c.kind WHEN 'DATE[]' THEN 'date' WHEN 'BIGINT[]' THEN 'bigint' ELSE 'string' END
        AS data_type,
    coalesce(len(c.cells), 0) AS row_count,
    coalesce(len(c.cells) - list_count(c.cells), 0) AS null_count,
    CASE WHEN data_type = 'string' THEN coalesce(length(array_to_string(c.cells, '')), 0) END
        AS total_chars,
    CASE WHEN data_type = 'date' THEN list_min(c.cells)::DATE END AS min_date,
    CASE WHEN data_type = 'date' THEN list_max(c.cells)::DATE END AS max_date
FROM described, unnest(columns) WITH ORDINALITY AS listed(c, place)
