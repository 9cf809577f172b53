SELECT grouping(SHIFT) = 1 AS IS_TOTAL, SHIFT,
       sum(UNITS_PRODUCED)::BIGINT AS TOTAL_PRODUCED, sum(UNITS_FAILED)::BIGINT AS TOTAL_FAILED,
       avg(EFFICIENCY_PCT) AS AVG_EFFICIENCY_PCT, TOTAL_FAILED / nullif(TOTAL_PRODUCED, 0) * 100 AS FAILURE_RATE_PCT
FROM load_production_output
GROUP BY ROLLUP (SHIFT)
