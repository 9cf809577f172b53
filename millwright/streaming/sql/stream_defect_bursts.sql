WITH gaps AS (
    SELECT *, DATE - lag(DATE) OVER (PARTITION BY MACHINE_ID, DEFECT_TYPE ORDER BY DATE) AS gap
    FROM load_quality_defects WHERE MACHINE_ID IS NOT NULL AND DEFECT_TYPE IS NOT NULL AND DATE IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY MACHINE_ID, DEFECT_TYPE ORDER BY DATE) AS run FROM gaps
)
SELECT MACHINE_ID, DEFECT_TYPE, min(DATE) AS START_DATE, max(DATE) AS END_DATE, count(*) AS DEFECT_COUNT,
       coalesce(sum(UNITS_AFFECTED), 0)::BIGINT AS UNITS_AFFECTED, max(SEVERITY_SCORE) AS MAX_SEVERITY_SCORE
FROM runs
GROUP BY MACHINE_ID, DEFECT_TYPE, run
HAVING count(*) >= 3
