WITH readable AS (FROM {{pages}} WHERE results IS NOT NULL),
landed AS (
    SELECT pull_id, total_reported_by_api AS reported_total, count(file_name) AS landed_pages,
        coalesce(sum(len(results)), 0)::BIGINT AS landed_records
    FROM pull_manifests LEFT JOIN readable USING (pull_id) GROUP BY ALL
),
busiest AS (
    SELECT pull_id, year, sum(len(results))::BIGINT AS records
    FROM readable WHERE year IS NOT NULL GROUP BY pull_id, year
    QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY records DESC, year) = 1
)
SELECT landed.*, reported_total - landed_records AS shortfall,
    year AS busiest_year, records AS busiest_year_records, 25000 - records AS cap_headroom
FROM landed LEFT JOIN busiest USING (pull_id)
