SELECT 'machine_health' AS TABLE_NAME, count(*) AS ROWS_WRITTEN,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS EMPTY_FIELDS, count(DISTINCT dated) AS DAYS_COVERED
FROM (SELECT DATE AS dated, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM export_machine_health)
UNION ALL
SELECT 'production_output' AS TABLE_NAME, count(*) AS ROWS_WRITTEN,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS EMPTY_FIELDS, count(DISTINCT dated) AS DAYS_COVERED
FROM (SELECT DATE AS dated, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM export_production_output)
UNION ALL
SELECT 'maintenance_workorders' AS TABLE_NAME, count(*) AS ROWS_WRITTEN,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS EMPTY_FIELDS, count(DISTINCT dated) AS DAYS_COVERED
FROM (SELECT REPORTED_DATE AS dated, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM export_workorders)
UNION ALL
SELECT 'quality_defects' AS TABLE_NAME, count(*) AS ROWS_WRITTEN,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS EMPTY_FIELDS, count(DISTINCT dated) AS DAYS_COVERED
FROM (SELECT DATE AS dated, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM export_quality_defects)
