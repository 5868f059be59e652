SELECT count(*) AS recalls,
    count(DISTINCT state) AS distinct_states,
    count(*) FILTER (classification = 'Class I') AS class_i,
    count(*) FILTER (classification = 'Class II') AS class_ii,
    count(*) FILTER (classification = 'Class III') AS class_iii,
    count(*) FILTER (classification = 'Not Yet Classified') AS not_yet_classified,
    count(*) FILTER ((has_class OR classification = 'Not Yet Classified') IS NOT TRUE) AS other_class
FROM {{recalls}}
