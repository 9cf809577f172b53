WITH h AS (
    SELECT OPERATOR_ID, count(DISTINCT MACHINE_ID) AS tended,
           sum(UPTIME_HOURS) / nullif(sum(UPTIME_HOURS) + sum(DOWNTIME_HOURS), 0) * 100 AS UPTIME_PCT
    FROM load_machine_health GROUP BY ALL
), p AS (
    SELECT OPERATOR_ID, sum(UNITS_PRODUCED)::BIGINT AS made, avg(EFFICIENCY_PCT) AS AVG_EFFICIENCY_PCT,
           sum(UNITS_FAILED) / nullif(sum(UNITS_PRODUCED), 0) * 100 AS FAILURE_RATE_PCT
    FROM load_production_output GROUP BY ALL
), duties AS (
    SELECT OPERATOR_ID, DATE, SHIFT FROM load_machine_health
    UNION SELECT OPERATOR_ID, DATE, SHIFT FROM load_production_output
), s AS (SELECT OPERATOR_ID, count(DATE) FILTER (SHIFT <> 'Unknown') AS SHIFTS_WORKED FROM duties GROUP BY ALL)
SELECT OPERATOR_ID, SHIFTS_WORKED, coalesce(tended, 0) AS MACHINES, UPTIME_PCT, made AS UNITS_PRODUCED,
       AVG_EFFICIENCY_PCT, FAILURE_RATE_PCT
FROM s LEFT JOIN h USING (OPERATOR_ID) LEFT JOIN p USING (OPERATOR_ID)
WHERE OPERATOR_ID IS NOT NULL
