WITH done AS (
    SELECT MACHINE_ID, COMPLETED_DATE, max(WO_ID) AS WO_ID
    FROM load_workorders WHERE STATUS = 'Completed' AND COMPLETED_DATE IS NOT NULL GROUP BY ALL
)
SELECT DEFECT_ID, d.MACHINE_ID, d.DATE, WO_ID AS LAST_WO_ID, COMPLETED_DATE AS LAST_COMPLETED_DATE,
       (d.DATE - COMPLETED_DATE)::INTEGER AS DAYS_SINCE
FROM load_quality_defects d ASOF LEFT JOIN done ON d.MACHINE_ID = done.MACHINE_ID AND d.DATE >= COMPLETED_DATE
