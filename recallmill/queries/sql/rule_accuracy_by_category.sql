WITH judged AS (
    SELECT label, category AS ruled FROM {{categorized_records}}
    JOIN (
        SELECT record_seq, arg_max(category, review_id) AS label
        FROM reason_reviews WHERE category IS NOT NULL GROUP BY ALL
    ) USING (record_seq)
)
SELECT category,
    count(*) FILTER (label = category) AS labelled,
    count(*) FILTER (ruled = category) AS predicted,
    count(*) FILTER (label = ruled) AS agreed,
    agreed / nullif(predicted, 0) AS rule_precision,
    agreed / nullif(labelled, 0) AS rule_recall
FROM (SELECT label AS category FROM judged UNION SELECT ruled FROM judged)
JOIN judged ON category IN (label, ruled) GROUP BY category
