WITH recalls AS (
    SELECT *, count(*) OVER (PARTITION BY event_id, category) AS category_rows
    FROM {{recalls}} WHERE event_id IS NOT NULL
)
SELECT event_id,
    count(recall_number) AS num_recalls,
    first(status ORDER BY
        list_position(['Ongoing', 'Completed', 'Terminated'], status) NULLS LAST, record_seq
    ) AS status,
    first(classification ORDER BY
        list_position(['Class I', 'Class II', 'Class III', 'Not Yet Classified'], classification)
            NULLS LAST,
        record_seq
    ) AS classification_primary,
    count(DISTINCT classification) AS distinct_classifications,
    first(category ORDER BY category_rows DESC, category) AS reason_category_primary,
    count(DISTINCT category) AS distinct_reason_categories,
    any_value(voluntary_mandated ORDER BY record_seq) AS voluntary_mandated,
    any_value(recalling_firm ORDER BY record_seq) AS recalling_firm,
    any_value(state ORDER BY record_seq) AS state,
    any_value(country ORDER BY record_seq) AS country,
    min(recall_initiation_date) AS first_recall_initiation_date,
    max(recall_initiation_date) AS last_recall_initiation_date,
    min(report_date) AS earliest_report_date,
    CASE WHEN count(*) = count(*) FILTER (recalls.status = 'Terminated')
        THEN max(termination_date) END AS event_termination_date
FROM recalls GROUP BY event_id
