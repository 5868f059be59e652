WITH steps AS (
    SELECT firm_key, num_recalls, classification_primary, first_recall_initiation_date AS day,
        day - lag(day) OVER (PARTITION BY firm_key ORDER BY day, event_id) AS gap
    FROM {{build_recall_events}} JOIN {{standardize_firm_names}} USING (recalling_firm)
    WHERE day IS NOT NULL
)
SELECT firm_key, count(*) AS events, sum(num_recalls)::BIGINT AS recalls,
    count(*) FILTER (classification_primary = 'Class I') AS class_i_events,
    min(day) AS first_date, max(day) AS last_date,
    min(gap)::INT AS shortest_gap_days, count(*) FILTER (gap <= 365) AS repeats_within_year
FROM steps GROUP BY firm_key HAVING count(*) >= 2
