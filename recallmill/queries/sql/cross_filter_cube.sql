SELECT grouping(state, category, year)::INT AS grain, state, category, year,
    count(*) AS recalls, count(*) FILTER (class_i) AS class_i_recalls,
    count(DISTINCT event_id) AS events
FROM {{recalls}} GROUP BY CUBE (state, category, year) HAVING count(*) > 0
