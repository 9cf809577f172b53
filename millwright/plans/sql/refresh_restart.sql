SELECT 'machine_health' AS TABLE_NAME, count(*) FILTER (FIRST_RECEIVED_AT < DATE '2024-02-01') AS ROWS_OLD,
       ROWS_OLD AS ROWS_AT_STOP, count(*) AS ROWS_NEW
FROM first_machine_health
UNION ALL
SELECT 'production_output' AS TABLE_NAME, count(*) FILTER (FIRST_RECEIVED_AT < DATE '2024-02-01') AS ROWS_OLD,
       ROWS_OLD AS ROWS_AT_STOP, count(*) AS ROWS_NEW
FROM first_production_output
UNION ALL
SELECT 'maintenance_workorders' AS TABLE_NAME, count(*) FILTER (FIRST_RECEIVED_AT < DATE '2024-02-01') AS ROWS_OLD,
       ROWS_OLD AS ROWS_AT_STOP, count(*) AS ROWS_NEW
FROM first_workorders
UNION ALL
SELECT 'quality_defects' AS TABLE_NAME, count(*) FILTER (FIRST_RECEIVED_AT < DATE '2024-02-01') AS ROWS_OLD,
       ROWS_OLD AS ROWS_AT_STOP, count(*) AS ROWS_NEW
FROM first_quality_defects
