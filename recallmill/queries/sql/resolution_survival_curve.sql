WITH watched AS (
    SELECT classification, coalesce(termination_date <= DATE '2026-06-30', false) AS ends,
        if(ends, days, DATE '2026-06-30' - recall_initiation_date)::INT AS lasts
    FROM {{tracked_recalls}} WHERE recall_initiation_date <= DATE '2026-06-30'
),
steps AS (
    SELECT DISTINCT classification, lasts AS days,
        count(*) OVER (PARTITION BY classification ORDER BY lasts DESC) AS at_risk,
        count(*) FILTER (ends) OVER (PARTITION BY classification, lasts) AS ended
    FROM watched QUALIFY ended > 0
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY classification ORDER BY days) AS open_share
FROM steps
