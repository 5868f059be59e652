-- Raw records with the cause that the keyword rules give them.
SELECT raw_recalls.*, coalesce(category, 'Other') AS category
FROM raw_recalls
LEFT JOIN (
    SELECT reason_for_recall, arg_min(category, rule_id) AS category FROM {{rule_hits}} GROUP BY ALL
) USING (reason_for_recall)
