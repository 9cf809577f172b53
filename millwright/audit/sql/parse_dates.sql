SELECT RAW_TEXT, parse_date(RAW_TEXT) AS PARSED_DATE, count(*) AS CELL_COUNT
FROM raw_cells
WHERE COLUMN_NAME LIKE '%DATE' AND RAW_TEXT IS NOT NULL
GROUP BY RAW_TEXT
