WITH h AS (
    SELECT MACHINE_ID, [month_of(DATE)] AS boxed, count(*) FILTER (STATUS = 'Down') AS down,
           sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 AS UPTIME_PCT,
           sum(UPTIME_HOURS) AS up
    FROM load_machine_health GROUP BY ALL
), w AS (
    SELECT MACHINE_ID, [month_of(REPORTED_DATE)] AS boxed, count(*) AS n, sum(COST_USD) AS spent
    FROM load_workorders GROUP BY ALL
), d AS (
    SELECT MACHINE_ID, [month_of(DATE)] AS boxed, count(*) AS n, sum(COST_USD) AS spent
    FROM load_quality_defects GROUP BY ALL
)
SELECT MACHINE_ID, boxed[1] AS MONTH, UPTIME_PCT, coalesce(down, 0) AS DOWN_COUNT, coalesce(w.n, 0) AS WORKORDERS,
       coalesce(w.spent, 0) AS MAINTENANCE_COST, coalesce(d.n, 0) AS DEFECT_COUNT, coalesce(d.spent, 0) AS DEFECT_COST,
       (MAINTENANCE_COST + DEFECT_COST) / nullif(up, 0) AS COST_PER_UPTIME_HOUR
FROM h FULL JOIN w USING (MACHINE_ID, boxed) FULL JOIN d USING (MACHINE_ID, boxed)
WHERE MACHINE_ID IS NOT NULL
