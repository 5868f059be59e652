-- Each recall within the dates of each selection, and whether it passes either of the two lists.
SELECT selection_id, r.*,
    coalesce(len(states), 0) + coalesce(len(categories), 0) > 0 AS chooses,
    coalesce(len(states), 0) = 0 OR list_contains(states, state) AS passes_states,
    coalesce(len(categories), 0) = 0 OR list_contains(categories, category) AS passes_categories
FROM saved_selections
JOIN {{recalls}} r ON (date_from IS NULL OR recall_initiation_date >= date_from)
    AND (date_to IS NULL OR recall_initiation_date <= date_to)
