SELECT state,
    unnest(['Recall Count', '% Class I (Most Severe)', 'Avg Severity Score']) AS measure,
    unnest([count(recall_number)::DOUBLE, avg(class_i::INT), avg(severity_score)]) AS value,
    if(count(DISTINCT category) = 1, any_value(category), '*') AS tooltip_category
FROM {{recalls}} WHERE state IS NOT NULL GROUP BY state
