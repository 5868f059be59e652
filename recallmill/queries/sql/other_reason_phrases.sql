WITH words AS (
    SELECT record_seq, category, word,
        lead(word) OVER (PARTITION BY record_seq ORDER BY place) AS next_word
    FROM {{categorized_records}},
        unnest(regexp_extract_all(lower(reason_for_recall), '\pL+')) WITH ORDINALITY AS w(word, place)
),
phrases AS (
    SELECT record_seq, category, word AS phrase FROM words
    UNION SELECT record_seq, category, word || ' ' || next_word FROM words WHERE next_word IS NOT NULL
)
SELECT phrase, count(*) FILTER (category = 'Other') AS other_rows, count(*) AS all_rows,
    row_number() OVER (ORDER BY other_rows DESC, phrase)::INT AS ordinal
FROM phrases GROUP BY phrase HAVING other_rows >= all_rows / 2 QUALIFY ordinal <= 100
