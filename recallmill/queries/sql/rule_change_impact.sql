WITH drafts AS (
    SELECT rule_id, category, coalesce(draft_pattern, rule_pattern) AS rule_pattern FROM reason_rules
)
SELECT today.category AS old_category, drafted.category AS new_category, count(*) AS recalls,
    first(today.reason_for_recall ORDER BY record_seq) AS example_reason
FROM {{categorized_records}} today
JOIN (WITH reason_rules AS (FROM drafts) FROM {{categorized_records}}) drafted USING (record_seq)
GROUP BY ALL
