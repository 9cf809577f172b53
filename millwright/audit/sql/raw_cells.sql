-- Every sheet cell of the four logs, nulls included.
SELECT 'machine_health' AS TABLE_NAME, upper(header) AS COLUMN_NAME, RAW_TEXT
FROM machine_health_log UNPIVOT INCLUDE NULLS (RAW_TEXT FOR header IN (COLUMNS(* EXCLUDE (received_at))))
UNION ALL
SELECT 'production_output' AS TABLE_NAME, upper(header) AS COLUMN_NAME, RAW_TEXT
FROM production_output_log UNPIVOT INCLUDE NULLS (RAW_TEXT FOR header IN (COLUMNS(* EXCLUDE (received_at))))
UNION ALL
SELECT 'maintenance_workorders' AS TABLE_NAME, upper(header) AS COLUMN_NAME, RAW_TEXT
FROM maintenance_workorders_log UNPIVOT INCLUDE NULLS (RAW_TEXT FOR header IN (COLUMNS(* EXCLUDE (received_at))))
UNION ALL
SELECT 'quality_defects' AS TABLE_NAME, upper(header) AS COLUMN_NAME, RAW_TEXT
FROM quality_defects_log UNPIVOT INCLUDE NULLS (RAW_TEXT FOR header IN (COLUMNS(* EXCLUDE (received_at))))
