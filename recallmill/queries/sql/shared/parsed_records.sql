-- Raw records with their dates as they would be read without corrections, as day_<column>.
SELECT *,
    CASE WHEN regexp_full_match(COLUMNS('(.*)_date$'), '[0-9]{8}') AND COLUMNS('(.*)_date$') >= '0001'
        THEN try_strptime(COLUMNS('(.*)_date$'), '%Y%m%d')::DATE END AS 'day_\1'
FROM raw_recalls
