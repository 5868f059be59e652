SELECT state, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, state)::INT AS ordinal
FROM {{recalls}} WHERE state IS NOT NULL GROUP BY state QUALIFY ordinal <= 15
