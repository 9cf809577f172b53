WITH short AS (
    SELECT LINE_ID, DATE, SHIFT, sum(UNITS_PLANNED) - sum(UNITS_PRODUCED) AS shortfall
    FROM load_production_output WHERE UNITS_PLANNED IS NOT NULL AND UNITS_PRODUCED IS NOT NULL
    GROUP BY ALL HAVING shortfall > 0
), stops AS (
    SELECT LINE_ID, DATE, SHIFT, MACHINE_ID, sum(DOWNTIME_HOURS) AS down
    FROM health_on_lines WHERE DOWNTIME_HOURS > 0 GROUP BY ALL
), shares AS (
    SELECT *, shortfall * coalesce(down / sum(down) OVER (PARTITION BY LINE_ID, DATE, SHIFT), 1) AS lost
    FROM short LEFT JOIN stops USING (LINE_ID, DATE, SHIFT)
)
SELECT LINE_ID, MACHINE_ID, count(*) AS SHORT_SHIFTS, coalesce(sum(down), 0) AS DOWNTIME_HOURS, sum(lost) AS LOST_UNITS
FROM shares GROUP BY ALL
