WITH logged AS (SELECT DISTINCT MACHINE_ID, DATE FROM load_machine_health WHERE DATE IS NOT NULL)
SELECT a.MACHINE_ID, a.DATE + 1 AS START_DATE, b.DATE - 1 AS END_DATE, (b.DATE - a.DATE - 1)::INTEGER AS DAYS_MISSING,
       a.DATE >= '2023-11-01' AND b.DATE <= '2024-04-30' AS IN_PERIOD
FROM logged a ASOF JOIN logged b ON a.MACHINE_ID = b.MACHINE_ID AND a.DATE < b.DATE
WHERE DAYS_MISSING > 0
