WITH
m AS (SELECT month_of(REPORTED_DATE) AS MONTH, sum(COST_USD) AS MAINTENANCE_COST FROM load_workorders GROUP BY ALL),
d AS (SELECT month_of(DATE) AS MONTH, sum(COST_USD) AS DEFECT_COST FROM load_quality_defects GROUP BY ALL)
SELECT coalesce(m.MONTH, d.MONTH) AS MONTH, MAINTENANCE_COST, DEFECT_COST
FROM m FULL JOIN d ON m.MONTH IS NOT DISTINCT FROM d.MONTH
