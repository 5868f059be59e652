WITH counts AS (SELECT classification, days, count(*) AS n FROM {{fenced_durations}} GROUP BY ALL),
pairs AS (
    SELECT a.classification AS class_a, b.classification AS class_b
    FROM {{severity_classes}} a JOIN {{severity_classes}} b ON a.classification < b.classification
),
sums AS (
    SELECT *,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE classification = class_a) AS n_a,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE classification = class_b) AS n_b,
        (
            SELECT coalesce(sum(a.n * b.n * if(a.days = b.days, 0.5, 1)), 0)::DOUBLE
            FROM counts a JOIN counts b ON a.days <= b.days
            WHERE a.classification = class_a AND b.classification = class_b
        ) AS u,
        (
            SELECT sum(t * t * t - t) FROM (
                SELECT sum(n) AS t FROM counts
                WHERE classification IN (class_a, class_b) GROUP BY days
            )
        ) AS s
    FROM pairs
)
SELECT class_a, class_b, n_a, n_b, u / compared AS prob_faster,
    (u - compared / 2) / sqrt(nullif(compared / 12 * (n + 1 - s / (n * (n - 1))), 0)) AS z
FROM (SELECT *, nullif(n_a * n_b, 0) AS compared, n_a + n_b AS n FROM sums)
