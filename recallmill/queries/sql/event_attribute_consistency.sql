WITH variety AS (
    SELECT count(DISTINCT COLUMNS([
        'recalling_firm', 'state', 'country', 'voluntary_mandated',
        'classification', 'reason_category', 'status'
    ]))
    FROM {{recalls}} WHERE event_id IS NOT NULL GROUP BY event_id
),
totals AS (SELECT count(*) AS events, count(CASE WHEN COLUMNS(*) > 1 THEN 1 END) FROM variety)
SELECT name AS attribute, events, value AS varying_events,
    value / nullif(events, 0) * 100 AS varying_pct
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (events)))
