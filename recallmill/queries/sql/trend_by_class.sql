SELECT year, classification, count(recall_number) AS recalls FROM {{recalls}} GROUP BY ALL
