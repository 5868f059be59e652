WITH parsed AS (
    SELECT year, classification, regexp_extract(
        raw_recalls.product_quantity, '^ *(\d+|\d{1,3}(?:,\d{3})+)(\.\d+)? *(\pL+)',
        ['whole', 'fraction', 'unit']
    ) AS parts
    FROM (SELECT record_seq, year, classification FROM {{recalls}})
    JOIN (SELECT record_seq, product_quantity FROM raw_recalls) raw_recalls USING (record_seq)
)
SELECT year, classification, nullif(lower(parts.unit), '') AS unit, count(*) AS recalls,
    sum(try_cast(replace(parts.whole, ',', '') || parts.fraction AS DOUBLE)) AS total_amount
FROM parsed GROUP BY ALL
