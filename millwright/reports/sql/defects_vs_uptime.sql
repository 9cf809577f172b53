WITH h AS (
    SELECT MACHINE_ID, min(MACHINE_NAME) AS MACHINE_NAME,
           sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 AS UPTIME_PCT
    FROM load_machine_health GROUP BY ALL
), d AS (SELECT MACHINE_ID, count(*) AS n FROM load_quality_defects GROUP BY ALL)
SELECT MACHINE_ID, MACHINE_NAME, UPTIME_PCT, coalesce(n, 0) AS DEFECT_COUNT
FROM h FULL JOIN d USING (MACHINE_ID)
WHERE MACHINE_ID IS NOT NULL
