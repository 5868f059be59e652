WITH document AS (
    SELECT to_json({
        kpis: struct_pack(total_recalls, total_events, pct_class_i, date_min, date_max),
        not_yet_classified_count: not_yet_classified_count,
        max_event_size: max_event_size,
        states_top15: array(SELECT struct_pack(state, count) FROM {{top_states}} ORDER BY ordinal),
        yearly_trend: array(SELECT trend FROM {{yearly_severity_trend}} trend ORDER BY year),
        reason_counts: array(
            SELECT struct_pack(category, count) FROM {{reason_category_counts}} ORDER BY ordinal
        ),
        resolution_time: array(
            SELECT box FROM {{resolution_time_box_stats}} box ORDER BY classification
        ),
        event_buckets: array(
            SELECT struct_pack(bucket, count) FROM {{event_size_histogram}} ORDER BY bucket_order
        ),
        faq_facts: struct_pack(
            top_state := {name: top_state_name, count: top_state_count, pct: top_state_pct},
            top_reason := {category: top_reason_category, count: top_reason_count, pct: top_reason_pct},
            other_reason_pct, mega_event_count, mega_event_recalls_pct, voluntary_pct, mandated_pct
        ),
        pull_date: (SELECT left(max(pulled_at), 10) FROM pull_manifests)
    }) AS payload
    FROM {{dashboard_kpis}} POSITIONAL JOIN {{faq_facts}}
)
SELECT fullkey[3:].replace('[', '.').replace(']', '').replace('"', '') AS path,
    CASE WHEN type <> 'VARCHAR' THEN (value ->> '$')::DOUBLE END AS number_value,
    CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text_value
FROM document, json_tree(payload) WHERE type NOT IN ('OBJECT', 'ARRAY')
