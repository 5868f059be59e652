WITH spellings AS (
    SELECT recalling_firm, count(*) AS recalls,
        lower(recalling_firm).regexp_replace('[^\pL\pN]+', ' ', 'g').trim(' ')
            .regexp_replace(' (inc|llc|co|corp|ltd)$', '') AS firm_key
    FROM raw_recalls WHERE recalling_firm NOT IN (FROM missing_tokens) GROUP BY recalling_firm
)
SELECT recalling_firm, firm_key,
    first(recalling_firm) OVER (PARTITION BY firm_key ORDER BY recalls DESC, recalling_firm)
        AS standard_name,
    recalls, count(*) OVER (PARTITION BY firm_key) AS spellings
FROM spellings WHERE firm_key <> ''
