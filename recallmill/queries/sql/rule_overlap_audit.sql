WITH hits AS (
    SELECT *, min(rule_id) OVER reason AS winning_rule_id,
        arg_min(category, rule_id) OVER reason AS winning_category
    FROM {{rule_hits}} WINDOW reason AS (PARTITION BY reason_for_recall)
)
SELECT winning_rule_id, rule_id AS matching_rule_id, winning_category, category AS matching_category,
    count(*) AS recalls
FROM hits JOIN raw_recalls USING (reason_for_recall) GROUP BY ALL
