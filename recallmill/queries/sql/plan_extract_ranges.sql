WITH RECURSIVE daily AS MATERIALIZED (
    SELECT day_recall_initiation AS day, count(*) AS n FROM {{parsed_records}} GROUP BY ALL
),
ranges(cap, range_start, range_end) AS (
    SELECT unnest([25000, 250]), make_date(year, 1, 1), make_date(year, 12, 31)
    FROM range(2004, 2027) years(year)
    UNION ALL
    SELECT cap, unnest([range_start, range_start + half]), unnest([range_start + half - 1, range_end])
    FROM (SELECT *, ceil((range_end - range_start + 1) / 2)::INT AS half FROM ranges)
    WHERE range_start < range_end
        AND (SELECT sum(n) FROM daily WHERE day BETWEEN range_start AND range_end) > cap
)
SELECT cap, range_start, range_end, coalesce(sum(n), 0)::BIGINT AS records, records > cap AS overflows
FROM ranges LEFT JOIN daily ON day BETWEEN range_start AND range_end
GROUP BY cap, range_start, range_end HAVING records <= cap OR range_start = range_end
