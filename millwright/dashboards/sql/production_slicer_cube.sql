SELECT grouping(MONTH, SHIFT, LINE_ID, PRODUCT_TYPE)::INTEGER AS ROLLED_UP, MONTH, SHIFT, LINE_ID, PRODUCT_TYPE,
       count(*) AS RECORDS, sum(UNITS_PLANNED)::BIGINT AS UNITS_PLANNED, sum(UNITS_PRODUCED)::BIGINT AS UNITS_PRODUCED,
       sum(UNITS_FAILED)::BIGINT AS UNITS_FAILED, avg(EFFICIENCY_PCT) AS AVG_EFFICIENCY_PCT
FROM (SELECT *, month_of(DATE) AS MONTH FROM load_production_output)
GROUP BY CUBE (MONTH, SHIFT, LINE_ID, PRODUCT_TYPE)
HAVING count(*) > 0
