SELECT classification, (floor(days / 30) * 30)::INT AS bin_start, count(*) AS recalls,
    count(*) / sum(count(*)) OVER (PARTITION BY classification) AS share
FROM {{recalls}} WHERE has_class AND days IS NOT NULL GROUP BY classification, bin_start
