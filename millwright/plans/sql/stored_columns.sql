-- Every column of the four stored tables with its numbers of values.
SELECT 'machine_health' AS TABLE_NAME, COLUMN_NAME,
       n[1] AS ROW_COUNT, n[1] - n[2] AS NULL_COUNT, n[3] AS DISTINCT_COUNT
FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM load_machine_health)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE n)
UNION ALL
SELECT 'production_output' AS TABLE_NAME, COLUMN_NAME,
       n[1] AS ROW_COUNT, n[1] - n[2] AS NULL_COUNT, n[3] AS DISTINCT_COUNT
FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM load_production_output)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE n)
UNION ALL
SELECT 'maintenance_workorders' AS TABLE_NAME, COLUMN_NAME,
       n[1] AS ROW_COUNT, n[1] - n[2] AS NULL_COUNT, n[3] AS DISTINCT_COUNT
FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM load_workorders)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE n)
UNION ALL
SELECT 'quality_defects' AS TABLE_NAME, COLUMN_NAME,
       n[1] AS ROW_COUNT, n[1] - n[2] AS NULL_COUNT, n[3] AS DISTINCT_COUNT
FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM load_quality_defects)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE n)
