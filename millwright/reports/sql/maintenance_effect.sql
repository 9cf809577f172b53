WITH done AS (
    SELECT DISTINCT MACHINE_ID, COMPLETED_DATE, WO_TYPE FROM load_workorders
    WHERE STATUS = 'Completed' AND MACHINE_ID IS NOT NULL AND COMPLETED_DATE IS NOT NULL
)
SELECT *,
    (SELECT sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 FROM load_machine_health h
     WHERE h.MACHINE_ID = done.MACHINE_ID AND COMPLETED_DATE - h.DATE BETWEEN 1 AND 7) AS UPTIME_PCT_BEFORE,
    (SELECT sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 FROM load_machine_health h
     WHERE h.MACHINE_ID = done.MACHINE_ID AND h.DATE - COMPLETED_DATE BETWEEN 1 AND 7) AS UPTIME_PCT_AFTER,
    (SELECT count(*) FROM load_quality_defects d
     WHERE d.MACHINE_ID = done.MACHINE_ID AND COMPLETED_DATE - d.DATE BETWEEN 1 AND 7) AS DEFECTS_BEFORE,
    (SELECT count(*) FROM load_quality_defects d
     WHERE d.MACHINE_ID = done.MACHINE_ID AND d.DATE - COMPLETED_DATE BETWEEN 1 AND 7) AS DEFECTS_AFTER
FROM done
