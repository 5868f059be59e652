-- The classified, dated recalls that are still open or have a believable termination date.
FROM {{recalls}}
WHERE has_class AND recall_initiation_date IS NOT NULL
    AND (days < 0 OR (status = 'Terminated' AND termination_date IS NULL)) IS NOT TRUE
