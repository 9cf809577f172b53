SELECT TABLE_NAME, COLUMN_NAME, RAW_TEXT,
       CASE WHEN COLUMN_NAME LIKE 'UNITS%' THEN if(parse_int(RAW_TEXT) IS NULL, 'not_a_number', NULL)
            WHEN COLUMN_NAME SIMILAR TO '.*(HOURS|MIN|USD)'
            THEN if(parse_double(RAW_TEXT) IS NULL, 'not_a_number', NULL)
            WHEN length(RAW_TEXT) > CASE
                WHEN COLUMN_NAME IN ('MACHINE_ID', 'OPERATOR_ID', 'WO_ID', 'TECHNICIAN_ID', 'INSPECTOR_ID') THEN 10
                WHEN COLUMN_NAME IN ('PRODUCT_TYPE', 'PARTS_USED', 'DEFECT_TYPE') THEN 30
                WHEN COLUMN_NAME IN ('MACHINE_NAME', 'ROOT_CAUSE') THEN 50
                ELSE 20 END THEN 'too_long'
       END AS PROBLEM,
       count(*) AS CELL_COUNT
FROM raw_cells
WHERE RAW_TEXT IS NOT NULL AND COLUMN_NAME NOT LIKE '%DATE' AND COLUMN_NAME <> 'NOTES'
GROUP BY TABLE_NAME, COLUMN_NAME, RAW_TEXT
HAVING PROBLEM IS NOT NULL
