-- Each recall that has a duration and a severity class, with the quartiles and fences of its class.
SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS fence_lo, q[3] + 1.5 * (q[3] - q[1]) AS fence_hi
FROM (
    SELECT record_seq, classification, days,
        quantile_cont(days, [0.25, 0.5, 0.75]) OVER (PARTITION BY classification) AS q
    FROM {{recalls}} WHERE has_class AND days IS NOT NULL
)
