WITH recalls AS (FROM {{clean_recalls}}),
events AS (FROM {{build_recall_events}}),
raw AS (SELECT count(*) FROM raw_recalls),
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM events) ON COLUMNS(*)),
checks(check_name, expected, found) AS (
    SELECT 'recall_total', (FROM raw), count(*) FROM recalls
    UNION ALL SELECT 'category_sum', (FROM raw), sum(count) FROM {{reason_category_counts}}
    UNION ALL SELECT 'trend_sum', (FROM raw), sum(class_i + class_ii + class_iii)
    FROM {{yearly_severity_trend}}
    UNION ALL SELECT 'recalls_in_events', (FROM raw), sum(num_recalls) FROM events
    UNION ALL SELECT 'event_total', (SELECT count(DISTINCT event_id) FROM recalls), count(*)
    FROM events
    UNION ALL SELECT 'unknown_states', 0, count(state)
    FROM recalls WHERE state NOT IN (SELECT state_code FROM state_codes)
    UNION ALL SELECT 'states_on_map', 50, count(DISTINCT state)
    FROM recalls WHERE state NOT IN ('DC', 'PR', 'GU', 'VI')
    UNION ALL SELECT 'all_null_event_columns', 0, count(*) FROM filled WHERE value = 0
)
SELECT check_name, expected, coalesce(found, 0)::BIGINT AS actual, expected = actual AS passed
FROM checks
