SELECT MACHINE_ID, count(*) AS DEFECT_COUNT, count(*) / sum(count(*)) OVER () * 100 AS SHARE_PCT
FROM load_quality_defects
GROUP BY MACHINE_ID
