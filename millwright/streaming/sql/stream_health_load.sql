SELECT DATE, STATUS, count(*) AS LOG_COUNT, count(DISTINCT MACHINE_ID) AS MACHINES,
       sum(UPTIME_HOURS) AS UPTIME_HOURS, sum(DOWNTIME_HOURS) AS DOWNTIME_HOURS
FROM load_machine_health
GROUP BY ALL
