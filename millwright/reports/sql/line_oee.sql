WITH h AS (
    SELECT LINE_ID, count(DISTINCT MACHINE_ID) AS n_machines, count(*) AS n_rows,
           sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 AS AVAILABILITY_PCT
    FROM health_on_lines GROUP BY ALL
), p AS (
    SELECT LINE_ID, sum(UNITS_PRODUCED) / nullif(sum(UNITS_PLANNED), 0) * 100 AS PERFORMANCE_PCT,
           (sum(UNITS_PRODUCED) - sum(UNITS_FAILED)) / nullif(sum(UNITS_PRODUCED), 0) * 100 AS QUALITY_PCT
    FROM load_production_output WHERE COLUMNS('UNITS_.*|LINE_ID') IS NOT NULL GROUP BY ALL
)
SELECT LINE_ID, coalesce(n_machines, 0) AS MACHINES, coalesce(n_rows, 0) AS LOG_COUNT, AVAILABILITY_PCT,
       PERFORMANCE_PCT, QUALITY_PCT, AVAILABILITY_PCT * PERFORMANCE_PCT * QUALITY_PCT / 10000 AS OEE_PCT,
       OEE_PCT < 85 AS BELOW_TARGET
FROM p LEFT JOIN h USING (LINE_ID)
