SELECT 'machine_health' AS TABLE_NAME, *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_machine_health)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_COUNT)
WHERE NULL_COUNT > 0
UNION ALL
SELECT 'production_output' AS TABLE_NAME, *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_production_output)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_COUNT)
WHERE NULL_COUNT > 0
UNION ALL
SELECT 'maintenance_workorders' AS TABLE_NAME, *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_workorders)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_COUNT)
WHERE NULL_COUNT > 0
UNION ALL
SELECT 'quality_defects' AS TABLE_NAME, *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM clean_quality_defects)
      ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_COUNT)
WHERE NULL_COUNT > 0
