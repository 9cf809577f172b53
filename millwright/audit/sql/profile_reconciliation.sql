WITH both_sides AS (
    SELECT 'machine_health' AS TABLE_NAME, DATE AS dated, UPTIME_HOURS::DOUBLE AS amount, is_stored
    FROM (SELECT *, false AS is_stored FROM export_machine_health
          UNION ALL BY NAME SELECT *, true AS is_stored FROM load_machine_health)
    UNION ALL
    SELECT 'production_output' AS TABLE_NAME, DATE AS dated, UNITS_PRODUCED::DOUBLE AS amount, is_stored
    FROM (SELECT *, false AS is_stored FROM export_production_output
          UNION ALL BY NAME SELECT *, true AS is_stored FROM load_production_output)
    UNION ALL
    SELECT 'maintenance_workorders' AS TABLE_NAME, REPORTED_DATE AS dated, COST_USD::DOUBLE AS amount, is_stored
    FROM (SELECT *, false AS is_stored FROM export_workorders
          UNION ALL BY NAME SELECT *, true AS is_stored FROM load_workorders)
    UNION ALL
    SELECT 'quality_defects' AS TABLE_NAME, DATE AS dated, COST_USD::DOUBLE AS amount, is_stored
    FROM (SELECT *, false AS is_stored FROM export_quality_defects
          UNION ALL BY NAME SELECT *, true AS is_stored FROM load_quality_defects)
)
SELECT TABLE_NAME, month_of(dated) AS MONTH, count(*) FILTER (NOT is_stored) AS EXPORT_ROWS,
       count(*) FILTER (is_stored) AS STORED_ROWS, coalesce(sum(amount) FILTER (NOT is_stored), 0) AS EXPORT_TOTAL,
       coalesce(sum(amount) FILTER (is_stored), 0) AS STORED_TOTAL
FROM both_sides
GROUP BY ALL
