SELECT LINE_ID, DATE, made AS UNITS_PRODUCED, failed / made AS FAILED_SHARE,
       sum(failed) OVER (PARTITION BY LINE_ID) / sum(made) OVER (PARTITION BY LINE_ID) AS CENTER,
       CENTER + 3 * sqrt(CENTER * (1 - CENTER) / made) AS UPPER_LIMIT, FAILED_SHARE > UPPER_LIMIT AS OUT_OF_CONTROL
FROM (
    SELECT LINE_ID, DATE, sum(UNITS_PRODUCED)::BIGINT AS made, sum(UNITS_FAILED) AS failed
    FROM load_production_output
    WHERE LINE_ID IS NOT NULL AND DATE IS NOT NULL AND UNITS_PRODUCED > 0 AND UNITS_FAILED >= 0
    GROUP BY ALL
)
