SELECT MACHINE_ID,
       (row_number() OVER (PARTITION BY MACHINE_ID ORDER BY count(*) DESC, ERROR_CODE))::INTEGER AS CODE_RANK,
       ERROR_CODE, count(*) AS LOG_COUNT, coalesce(sum(DOWNTIME_HOURS), 0) AS DOWNTIME_HOURS,
       count(*) / sum(count(*)) OVER (PARTITION BY MACHINE_ID) * 100 AS SHARE_PCT
FROM load_machine_health
WHERE MACHINE_ID IS NOT NULL AND ERROR_CODE IS NOT NULL
GROUP BY MACHINE_ID, ERROR_CODE
QUALIFY CODE_RANK <= 3
