SELECT DATE, LINE_ID,
       count(*) AS RECORDS, sum(UNITS_PLANNED)::BIGINT AS UNITS_PLANNED, sum(UNITS_PRODUCED)::BIGINT AS UNITS_PRODUCED,
       sum(UNITS_FAILED)::BIGINT AS UNITS_FAILED, avg(EFFICIENCY_PCT) AS AVG_EFFICIENCY_PCT
FROM load_production_output
GROUP BY ALL
