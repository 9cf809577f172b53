WITH h AS (
    SELECT DATE, SHIFT, sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 AS AVAILABILITY_PCT
    FROM load_machine_health GROUP BY ALL
), p AS (
    SELECT DATE, SHIFT, sum(UNITS_PRODUCED) / nullif(sum(UNITS_PLANNED), 0) * 100 AS PERFORMANCE_PCT,
           (sum(UNITS_PRODUCED) - sum(UNITS_FAILED)) / nullif(sum(UNITS_PRODUCED), 0) * 100 AS QUALITY_PCT
    FROM load_production_output WHERE COLUMNS('UNITS_.*') IS NOT NULL GROUP BY ALL
)
SELECT *, AVAILABILITY_PCT * PERFORMANCE_PCT * QUALITY_PCT / 10000 AS OEE_PCT, OEE_PCT < 85 AS BELOW_TARGET
FROM h JOIN p USING (DATE, SHIFT)
