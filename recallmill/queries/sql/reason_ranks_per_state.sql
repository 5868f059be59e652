SELECT state, category, count(*) AS recalls,
    rank() OVER (PARTITION BY state ORDER BY count(*) DESC)::INT AS reason_rank,
    row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, category) = 1 AS is_top
FROM {{recalls}} WHERE state IS NOT NULL GROUP BY state, category
