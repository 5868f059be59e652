SELECT year,
    count(*) FILTER (classification = 'Class I') AS class_i,
    count(*) FILTER (classification = 'Class II') AS class_ii,
    count(*) FILTER (classification = 'Class III') AS class_iii
FROM {{recalls}} WHERE has_class AND year IS NOT NULL GROUP BY year
