-- The fact table as the stages after cleaning see it, with the fields that they calculate.
SELECT *,
    reason_category AS category,
    year(recall_initiation_date)::INT AS year,
    (termination_date - recall_initiation_date)::INT AS days,
    classification IS NOT DISTINCT FROM 'Class I' AS class_i,
    classification IN ('Class I', 'Class II', 'Class III') AS has_class,
    CASE classification WHEN 'Class I' THEN 3 WHEN 'Class II' THEN 2 WHEN 'Class III' THEN 1 ELSE 0 END
        AS severity_score
FROM {{recalls_csv_handoff}}
