WITH corrected AS (
    SELECT r.* REPLACE (
        coalesce(c.recall_initiation_date, r.recall_initiation_date) AS recall_initiation_date
    )
    FROM {{categorized_records}} r LEFT JOIN date_corrections c USING (recall_number)
)
SELECT record_seq, recall_number,
    CASE WHEN regexp_full_match(event_id, '[0-9]{1,18}') THEN event_id::BIGINT END AS event_id,
    status, classification,
    if(voluntary_mandated IN ('', 'N/A'), 'Unknown', voluntary_mandated) AS voluntary_mandated,
    initial_firm_notification, category AS reason_category, reason_for_recall, recalling_firm, city,
    CASE WHEN country = 'United States' AND r.state IN (SELECT state_code FROM state_codes)
        THEN r.state END AS state,
    r.state AS state_raw, country, product_description, product_quantity, distribution_pattern,
    day_recall_initiation AS recall_initiation_date,
    day_center_classification AS center_classification_date,
    day_report AS report_date,
    day_termination AS termination_date
FROM (WITH raw_recalls AS (FROM corrected) FROM {{parsed_records}}) r
