SELECT COLUMN_NAME, RAW_TEXT, standard_label(RAW_TEXT) AS STANDARD_TEXT, count(*) AS CELL_COUNT
FROM raw_cells
WHERE RAW_TEXT IS NOT NULL AND COLUMN_NAME IN (
    'MACHINE_NAME', 'LOCATION', 'SHIFT', 'STATUS', 'LINE_ID', 'PRODUCT_TYPE', 'WO_TYPE', 'PRIORITY', 'PARTS_USED',
    'DEFECT_TYPE', 'SEVERITY', 'DISPOSITION')
GROUP BY COLUMN_NAME, RAW_TEXT
