WITH faults AS (
    SELECT MACHINE_ID, DATE, SHIFT, count(*) AS FAULT_COUNT
    FROM load_machine_health WHERE STATUS IN ('Down', 'Error') GROUP BY ALL
), defects AS (
    SELECT MACHINE_ID, DATE, SHIFT, count(*) AS DEFECT_COUNT,
           coalesce(sum(UNITS_AFFECTED), 0)::BIGINT AS UNITS_AFFECTED, coalesce(sum(COST_USD), 0) AS DEFECT_COST
    FROM load_quality_defects GROUP BY ALL
)
SELECT * FROM faults JOIN defects USING (MACHINE_ID, DATE, SHIFT)
