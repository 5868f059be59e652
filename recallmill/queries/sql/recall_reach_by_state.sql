WITH recalls AS (
    SELECT state AS seat,
        regexp_matches(lower(distribution_pattern), '\b(nation[ -]?wide|nationally|all (50 )?states)\b')
            AS to_all,
        distribution_pattern.regexp_replace('\s+', ' ', 'g')
            .regexp_replace('(?i)\bwashington,? d\.?c\b', 'DC', 'g') AS sent_to,
        -- Codes that are words too are struck out where they touch another word in capitals.
        sent_to.regexp_replace('\b(AND|ONLY)\b', '&', 'g')
            .regexp_replace('\b(IN|OR|ME|OK|HI) ?([,;/&] ?[A-Z]{2}\b)', '&\1\2', 'g')
            .regexp_replace('\b(IN|OR|ME|OK|HI) ([A-Z0-9])', 'WORD \2', 'g')
            .regexp_replace('([A-Z]) (IN|OR|ME|OK|HI)\b', '\1 WORD', 'g') AS codes
    FROM {{clean_recalls}}
),
states AS (
    SELECT *, (
        SELECT coalesce(string_agg(lower(longer.state_name), '|'), '^$') FROM state_codes longer
        WHERE longer.state_name LIKE '% ' || own.state_name
    ) AS longer_names
    FROM state_codes own
)
SELECT state_code AS state,
    count(*) FILTER (seat = state_code) AS seated,
    count(*) FILTER (NOT to_all AND (
        list_contains(tokens, state_code) OR CASE WHEN contains(words, lower(state_name))
            THEN contains(regexp_replace(words, longer_names, '', 'g'), ' ' || lower(state_name) || ' ') END
    )) AS named,
    count(*) FILTER (to_all) AS nationwide,
    named + nationwide AS reached
FROM states LEFT JOIN (
    SELECT *, regexp_extract_all(codes, '\w+') AS tokens,
        ' ' || regexp_replace(lower(sent_to), '[^\w ]', ' \0 ', 'g') || ' ' AS words
    FROM recalls
) ON true
GROUP BY state_code
