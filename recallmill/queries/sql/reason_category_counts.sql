SELECT category, count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, category)::INT AS ordinal
FROM {{recalls}} GROUP BY category
