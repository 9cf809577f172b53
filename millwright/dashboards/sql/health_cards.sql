SELECT grouping(SHIFT) = 1 AS IS_TOTAL, SHIFT,
       count(DISTINCT MACHINE_ID) AS TOTAL_MACHINES, avg(UPTIME_HOURS) AS AVG_UPTIME_HOURS,
       sum(DOWNTIME_HOURS) AS TOTAL_DOWNTIME_HOURS,
       count(*) FILTER (STATUS = 'Running') / nullif(count(*), 0) * 100 AS PRODUCTIVE_LOG_PCT,
       sum(if(STATUS = 'Running', coalesce(UPTIME_HOURS, 0) + coalesce(DOWNTIME_HOURS, 0), 0))
           / nullif(sum(coalesce(UPTIME_HOURS, 0) + coalesce(DOWNTIME_HOURS, 0)), 0) * 100 AS PRODUCTIVE_HOURS_PCT
FROM load_machine_health
GROUP BY ROLLUP (SHIFT)
