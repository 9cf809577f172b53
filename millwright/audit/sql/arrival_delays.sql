WITH arrivals AS (
    SELECT 'machine_health' AS TABLE_NAME, DATE, RECEIVED_AT FROM typed_machine_health
    UNION ALL SELECT 'production_output', DATE, RECEIVED_AT FROM typed_production_output
    UNION ALL SELECT 'quality_defects', DATE, RECEIVED_AT FROM typed_quality_defects
    UNION ALL
    SELECT 'maintenance_workorders', REPORTED_DATE, RECEIVED_AT FROM typed_workorder_versions WHERE UPDATE_ID IS NULL
), ranked AS (
    SELECT TABLE_NAME, (RECEIVED_AT::DATE - DATE)::INTEGER AS DELAY_DAYS,
           cume_dist() OVER (PARTITION BY TABLE_NAME ORDER BY DELAY_DAYS) AS arrived
    FROM arrivals WHERE DATE IS NOT NULL
)
SELECT TABLE_NAME, DELAY_DAYS, count(*) AS RAW_ROWS, max(arrived) * 100 AS ARRIVED_PCT FROM ranked GROUP BY ALL
