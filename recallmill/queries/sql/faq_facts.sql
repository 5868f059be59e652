WITH totals AS (
    SELECT nullif(count(*), 0) AS total,
        count(*) FILTER (category = 'Other') AS other,
        count(*) FILTER (voluntary_mandated = 'Voluntary: Firm initiated') AS voluntary,
        count(*) FILTER (voluntary_mandated = 'FDA Mandated') AS mandated
    FROM {{recalls}}
),
mega AS (
    SELECT count(*) AS events, coalesce(sum(num_recalls), 0) AS recalls
    FROM {{build_recall_events}} WHERE num_recalls > 100
),
place AS (FROM {{top_states}} WHERE ordinal = 1),
cause AS (FROM {{reason_category_counts}} WHERE category <> 'Other' ORDER BY ordinal LIMIT 1)
SELECT state AS top_state_name,
    place.count AS top_state_count,
    printf('%.1f', place.count / total * 100)::DOUBLE AS top_state_pct,
    category AS top_reason_category,
    cause.count AS top_reason_count,
    printf('%.1f', cause.count / total * 100)::DOUBLE AS top_reason_pct,
    printf('%.1f', other / total * 100)::DOUBLE AS other_reason_pct,
    mega.events AS mega_event_count,
    printf('%.1f', mega.recalls / total * 100)::DOUBLE AS mega_event_recalls_pct,
    printf('%.1f', voluntary / total * 100)::DOUBLE AS voluntary_pct,
    printf('%.1f', mandated / total * 100)::DOUBLE AS mandated_pct
FROM totals POSITIONAL JOIN mega POSITIONAL JOIN place POSITIONAL JOIN cause
