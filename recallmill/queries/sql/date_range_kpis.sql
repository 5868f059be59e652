SELECT range_name, count(record_seq) AS recalls, count(DISTINCT event_id) AS events,
    avg(class_i::INT) AS class_i_share,
    min(recall_initiation_date) AS date_min, max(recall_initiation_date) AS date_max
FROM (VALUES
    ('absolute', DATE '2016-01-01', DATE '2019-12-31'),
    ('last_365_days', DATE '2025-07-01', DATE '2026-06-30'),
    ('year_to_date', DATE '2026-01-01', DATE '2026-06-30'),
    ('all', NULL, NULL)
) ranges(range_name, first_day, last_day)
LEFT JOIN {{recalls}} ON range_name = 'all' OR recall_initiation_date BETWEEN first_day AND last_day
GROUP BY ALL
