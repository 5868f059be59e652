WITH counts AS (
    SELECT year::INT AS year,
        count(*) FILTER (recall_initiation_date <= DATE '2026-06-30') AS full_year,
        count(*) FILTER (month(recall_initiation_date) <= 6) AS to_date
    FROM range(2004, 2027) years(year) LEFT JOIN {{recalls}} USING (year) GROUP BY ALL
)
SELECT *, (to_date - prior_to_date) / nullif(prior_to_date, 0) * 100 AS change_pct,
    year = 2026 AS is_partial
FROM (SELECT *, lag(to_date) OVER (ORDER BY year) AS prior_to_date FROM counts)
