SELECT count(*) AS TOTAL_DEFECTS, sum(UNITS_AFFECTED)::BIGINT AS TOTAL_UNITS_AFFECTED, sum(COST_USD) AS TOTAL_COST,
       sum(COST_USD) FILTER (DISPOSITION = 'Rework') AS REWORK_ONLY_COST
FROM load_quality_defects
WHERE LINE_ID IN ('Final Pack', 'Pilot Cell', 'Flow 1')
