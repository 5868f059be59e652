SELECT year, (state IN ('CA', 'TX') AND category IN ('Listeria', 'Salmonella')) IS TRUE AS selected,
    count(*) AS recalls, count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share
FROM {{recalls}} GROUP BY year, selected
