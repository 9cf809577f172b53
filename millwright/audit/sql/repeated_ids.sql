SELECT 'machine_health' AS TABLE_NAME, ROW_ID, ROW_COUNT,
       concat_ws(',', *COLUMNS(* EXCLUDE (ROW_ID, ROW_COUNT))) AS DIFFERING_COLUMNS
FROM (SELECT LOG_ID AS ROW_ID, count(*) AS ROW_COUNT,
             CASE WHEN count(DISTINCT [COLUMNS(*)]) > 1 THEN min(alias(COLUMNS(*))) END
      FROM load_machine_health WHERE LOG_ID IS NOT NULL GROUP BY LOG_ID HAVING count(*) > 1)
UNION ALL
SELECT 'production_output' AS TABLE_NAME, ROW_ID, ROW_COUNT,
       concat_ws(',', *COLUMNS(* EXCLUDE (ROW_ID, ROW_COUNT))) AS DIFFERING_COLUMNS
FROM (SELECT RECORD_ID AS ROW_ID, count(*) AS ROW_COUNT,
             CASE WHEN count(DISTINCT [COLUMNS(*)]) > 1 THEN min(alias(COLUMNS(*))) END
      FROM load_production_output WHERE RECORD_ID IS NOT NULL GROUP BY RECORD_ID HAVING count(*) > 1)
UNION ALL
SELECT 'maintenance_workorders' AS TABLE_NAME, ROW_ID, ROW_COUNT,
       concat_ws(',', *COLUMNS(* EXCLUDE (ROW_ID, ROW_COUNT))) AS DIFFERING_COLUMNS
FROM (SELECT WO_ID AS ROW_ID, count(*) AS ROW_COUNT,
             CASE WHEN count(DISTINCT [COLUMNS(*)]) > 1 THEN min(alias(COLUMNS(*))) END
      FROM load_workorders WHERE WO_ID IS NOT NULL GROUP BY WO_ID HAVING count(*) > 1)
UNION ALL
SELECT 'quality_defects' AS TABLE_NAME, ROW_ID, ROW_COUNT,
       concat_ws(',', *COLUMNS(* EXCLUDE (ROW_ID, ROW_COUNT))) AS DIFFERING_COLUMNS
FROM (SELECT DEFECT_ID AS ROW_ID, count(*) AS ROW_COUNT,
             CASE WHEN count(DISTINCT [COLUMNS(*)]) > 1 THEN min(alias(COLUMNS(*))) END
      FROM load_quality_defects WHERE DEFECT_ID IS NOT NULL GROUP BY DEFECT_ID HAVING count(*) > 1)
