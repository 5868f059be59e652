SELECT pull_id, file_name, page_index,
    row_number() OVER (PARTITION BY pull_id ORDER BY file_name, page_index) AS load_order,
    unnest(json_transform(record, '{
        "recall_number": "VARCHAR", "event_id": "VARCHAR", "status": "VARCHAR",
        "classification": "VARCHAR", "voluntary_mandated": "VARCHAR",
        "initial_firm_notification": "VARCHAR", "reason_for_recall": "VARCHAR",
        "recalling_firm": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR",
        "product_description": "VARCHAR", "product_quantity": "VARCHAR",
        "distribution_pattern": "VARCHAR", "recall_initiation_date": "VARCHAR",
        "center_classification_date": "VARCHAR", "report_date": "VARCHAR",
        "termination_date": "VARCHAR"
    }'))
FROM {{page_records}}
