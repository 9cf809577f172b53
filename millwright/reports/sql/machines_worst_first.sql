SELECT row_number() OVER worst_first AS POSITION, *, (sum(DOWN_COUNT) OVER worst_first)::BIGINT AS DOWN_COUNT_SO_FAR
FROM machine_uptime
WINDOW worst_first AS (ORDER BY UPTIME_PCT NULLS FIRST, MACHINE_ID NULLS FIRST, MACHINE_NAME NULLS FIRST)
