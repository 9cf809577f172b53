SELECT MACHINE_ID, DEFECT_TYPE, count(*) AS ESTIMATED_COUNT
FROM load_quality_defects
WHERE MACHINE_ID IS NOT NULL AND DEFECT_TYPE IS NOT NULL
GROUP BY MACHINE_ID, DEFECT_TYPE
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
