SELECT sum(UNITS_PRODUCED)::BIGINT AS TOTAL_PRODUCED, sum(UNITS_FAILED)::BIGINT AS TOTAL_FAILED,
       avg(EFFICIENCY_PCT) AS AVG_EFFICIENCY_PCT, TOTAL_FAILED / nullif(TOTAL_PRODUCED, 0) * 100 AS FAILURE_RATE_PCT
FROM load_production_output
WHERE SHIFT IN ('Morning', 'Evening') AND DATE BETWEEN '2024-01-01' AND '2024-03-31'
