WITH failures AS (SELECT * FROM load_workorders WHERE WO_TYPE IN ('Corrective', 'Emergency')),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM failures e
        WHERE e.MACHINE_ID = f.MACHINE_ID AND f.REPORTED_DATE - e.COMPLETED_DATE BETWEEN 1 AND 14
    ) AS repeated
    FROM failures f
), f AS (
    SELECT MACHINE_ID, count(*) AS n, avg(RESOLUTION_DAYS) FILTER (RESOLUTION_DAYS >= 0) AS MTTR_DAYS,
           count(*) FILTER (repeated) AS repeats
    FROM marked GROUP BY ALL
), h AS (SELECT MACHINE_ID, sum(UPTIME_HOURS) AS up FROM load_machine_health GROUP BY ALL)
SELECT MACHINE_ID, coalesce(n, 0) AS FAILURES, up / n AS MTBF_HOURS, MTTR_DAYS, coalesce(repeats, 0) AS REPEAT_FAILURES
FROM h FULL JOIN f USING (MACHINE_ID)
WHERE MACHINE_ID IS NOT NULL
