WITH pairs AS (SELECT state AS state_raw, country, count(*) AS recalls FROM raw_recalls GROUP BY ALL),
readings AS (
    SELECT *,
        (SELECT min(state_code) FROM state_codes WHERE state_code = state_raw) AS by_exact,
        (SELECT min(state_code) FROM state_codes WHERE lower(state_code) = lower(trim(state_raw, ' ')))
            AS by_code,
        (SELECT min(state_code) FROM state_codes WHERE lower(state_name) = lower(trim(state_raw, ' ')))
            AS by_name
    FROM pairs
),
methods AS (
    SELECT *, CASE WHEN country = 'United States' AND by_exact IS NOT NULL THEN 'exact'
        WHEN (lower(trim(country, ' ')) IN ('united states', 'usa', 'us')) IS NOT TRUE THEN 'not_us'
        WHEN by_code IS NOT NULL THEN 'code'
        WHEN by_name IS NOT NULL THEN 'name' ELSE 'unknown' END AS method
    FROM readings
)
SELECT state_raw, country,
    CASE method WHEN 'exact' THEN by_exact WHEN 'code' THEN by_code WHEN 'name' THEN by_name END
        AS state,
    method, recalls
FROM methods
