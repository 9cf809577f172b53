WITH all_columns AS (
    SELECT 'machine_health' AS TABLE_NAME, upper(column_name) AS COLUMN_NAME
    FROM (DESCRIBE machine_health_log)
    UNION ALL
    SELECT 'production_output' AS TABLE_NAME, upper(column_name) AS COLUMN_NAME
    FROM (DESCRIBE production_output_log)
    UNION ALL
    SELECT 'maintenance_workorders' AS TABLE_NAME, upper(column_name) AS COLUMN_NAME
    FROM (DESCRIBE maintenance_workorders_log)
    UNION ALL
    SELECT 'quality_defects' AS TABLE_NAME, upper(column_name) AS COLUMN_NAME
    FROM (DESCRIBE quality_defects_log)
)
SELECT TABLE_NAME, COLUMN_NAME, count(cells.TABLE_NAME) - count(RAW_TEXT) AS NULLS_BEFORE,
       count(RAW_TEXT) - count(sentinel_to_null(RAW_TEXT)) AS SENTINELS,
       count(sentinel_to_null(RAW_TEXT)) AS VALUES_LEFT
FROM all_columns LEFT JOIN raw_cells cells USING (TABLE_NAME, COLUMN_NAME)
WHERE COLUMN_NAME <> 'RECEIVED_AT'
GROUP BY ALL
