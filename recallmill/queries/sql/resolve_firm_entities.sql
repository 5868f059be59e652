WITH RECURSIVE records AS MATERIALIZED (
    SELECT firm_key, city FROM {{recalls}} JOIN {{standardize_firm_names}} USING (recalling_firm)
),
seats AS (SELECT DISTINCT * FROM records),
-- DuckDB measures edits in bytes, so that only narrows the pairs down; the test is on characters.
typos AS (
    SELECT DISTINCT one, other
    FROM (
        SELECT a.firm_key AS one, b.firm_key AS other, unnest(range(length(a.firm_key))) AS kept
        FROM seats a JOIN seats b USING (city) WHERE levenshtein(a.firm_key, b.firm_key) <= 4
    )
    WHERE one[:kept] = other[:kept] AND one[kept + 2:] IN (other[kept + 1:], other[kept + 2:])
),
links AS MATERIALIZED (FROM typos UNION SELECT other, one FROM typos),
reach(firm_key, reached) AS (
    SELECT firm_key, firm_key FROM seats
    UNION SELECT firm_key, other FROM reach JOIN links ON one = reached
),
members AS (SELECT firm_key, min(reached) AS company_key FROM reach GROUP BY ALL)
FROM members JOIN (
    SELECT company_key, count(DISTINCT firm_key) AS company_keys, count(*) AS company_recalls
    FROM members JOIN records USING (firm_key) GROUP BY ALL
) USING (company_key)
