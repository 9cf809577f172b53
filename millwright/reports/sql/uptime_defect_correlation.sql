SELECT MONTH, count(*) AS MACHINES,
       CASE WHEN count(DISTINCT round(UPTIME_PCT, 10)) > 1 AND count(DISTINCT DEFECT_COUNT) > 1
            THEN corr(DEFECT_COUNT, UPTIME_PCT) END AS CORRELATION,
       CASE WHEN count(DISTINCT round(UPTIME_PCT, 10)) > 1 THEN regr_slope(DEFECT_COUNT, UPTIME_PCT) END
           AS DEFECTS_PER_POINT
FROM machine_scorecard
WHERE MONTH IS NOT NULL AND UPTIME_PCT IS NOT NULL
GROUP BY MONTH
HAVING count(*) >= 3
