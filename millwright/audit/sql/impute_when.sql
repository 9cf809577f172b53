SELECT * REPLACE (if(REWORK_HOURS IS NULL AND DISPOSITION = 'Scrap', 0, REWORK_HOURS) AS REWORK_HOURS)
FROM typed_quality_defects
