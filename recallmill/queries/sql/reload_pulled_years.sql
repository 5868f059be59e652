SELECT source_url, year, pull_id, count(*) AS records,
    count(*) FILTER ((record ->> 'status') = 'Terminated') AS terminated
FROM {{page_records}} JOIN pull_manifests USING (pull_id) WHERE year IS NOT NULL
GROUP BY source_url, year, pull_id, pulled_at
QUALIFY row_number() OVER (PARTITION BY source_url, year ORDER BY pulled_at DESC, pull_id DESC) = 1
