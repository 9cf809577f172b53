SELECT 'table_row_counts' AS REPORT, *
FROM (SELECT table_name AS KEY_1, NULL::VARCHAR AS KEY_2, COLUMNS(* EXCLUDE (table_name))::DOUBLE
      FROM table_row_counts)
UNPIVOT INCLUDE NULLS (MEASURE_VALUE FOR MEASURE_NAME IN (COLUMNS(* EXCLUDE (KEY_1, KEY_2))))
UNION ALL
SELECT 'machine_uptime' AS REPORT, *
FROM (SELECT MACHINE_ID AS KEY_1, MACHINE_NAME AS KEY_2, COLUMNS(* EXCLUDE (MACHINE_ID, MACHINE_NAME))::DOUBLE
      FROM machine_uptime)
UNPIVOT INCLUDE NULLS (MEASURE_VALUE FOR MEASURE_NAME IN (COLUMNS(* EXCLUDE (KEY_1, KEY_2))))
UNION ALL
SELECT 'line_efficiency' AS REPORT, *
FROM (SELECT LINE_ID AS KEY_1, NULL::VARCHAR AS KEY_2, COLUMNS(* EXCLUDE (LINE_ID))::DOUBLE
      FROM line_efficiency)
UNPIVOT INCLUDE NULLS (MEASURE_VALUE FOR MEASURE_NAME IN (COLUMNS(* EXCLUDE (KEY_1, KEY_2))))
UNION ALL
SELECT 'workorder_status_cost' AS REPORT, *
FROM (SELECT STATUS AS KEY_1, NULL::VARCHAR AS KEY_2, COLUMNS(* EXCLUDE (STATUS))::DOUBLE
      FROM workorder_status_cost)
UNPIVOT INCLUDE NULLS (MEASURE_VALUE FOR MEASURE_NAME IN (COLUMNS(* EXCLUDE (KEY_1, KEY_2))))
UNION ALL
SELECT 'top_defect_types' AS REPORT, *
FROM (SELECT DEFECT_TYPE AS KEY_1, SEVERITY AS KEY_2, COLUMNS(* EXCLUDE (DEFECT_TYPE, SEVERITY))::DOUBLE
      FROM top_defect_types)
UNPIVOT INCLUDE NULLS (MEASURE_VALUE FOR MEASURE_NAME IN (COLUMNS(* EXCLUDE (KEY_1, KEY_2))))
