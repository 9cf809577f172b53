WITH line_days AS (SELECT DISTINCT LINE_ID, DATE FROM load_production_output)
SELECT d.LINE_ID, d.DATE, (sum(UNITS_PRODUCED) FILTER (d.DATE - p.DATE <= 6))::BIGINT AS PRODUCED_7D,
       (sum(UNITS_FAILED) FILTER (d.DATE - p.DATE <= 6))::BIGINT AS FAILED_7D,
       FAILED_7D / nullif(PRODUCED_7D, 0) * 100 AS FAILURE_RATE_7D_PCT,
       sum(UNITS_FAILED) FILTER (d.DATE - p.DATE > 6) / nullif(sum(UNITS_PRODUCED) FILTER (d.DATE - p.DATE > 6), 0)
           * 100 AS PRIOR_RATE_7D_PCT
FROM line_days d JOIN load_production_output p ON d.LINE_ID = p.LINE_ID AND d.DATE - p.DATE BETWEEN 0 AND 13
GROUP BY d.LINE_ID, d.DATE
