-- Each reason text with the rules that match it. DuckDB's white space and word boundaries know only
-- ASCII, so other spaces become tabs and other letters become underscores first.
SELECT reason_for_recall, rule_id, category
FROM (
    SELECT DISTINCT reason_for_recall,
        lower(reason_for_recall)
            .regexp_replace('[^\x00-\x7F\PZ]', chr(9), 'g')
            .regexp_replace('[^\x00-\x7F\PL]', '_', 'g') AS searched
    FROM raw_recalls
)
JOIN reason_rules ON regexp_matches(searched, rule_pattern)
