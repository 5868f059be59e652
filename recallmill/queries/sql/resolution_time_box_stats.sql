SELECT classification, count(days) AS n,
    printf('%.1f', any_value(q[1]))::DOUBLE AS q1,
    printf('%.1f', any_value(q[2]))::DOUBLE AS median,
    printf('%.1f', any_value(q[3]))::DOUBLE AS q3,
    min(days::DOUBLE) FILTER (days >= fence_lo) AS whisker_lo,
    max(days::DOUBLE) FILTER (days <= fence_hi) AS whisker_hi,
    max(days::DOUBLE) AS true_max,
    count(*) FILTER (days < fence_lo OR days > fence_hi) AS outlier_count,
    printf('%.1f', outlier_count / nullif(n, 0) * 100)::DOUBLE AS outlier_pct
FROM {{severity_classes}} LEFT JOIN {{fenced_durations}} USING (classification)
GROUP BY classification
