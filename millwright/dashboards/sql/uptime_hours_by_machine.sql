SELECT MACHINE_ID, MACHINE_NAME, sum(UPTIME_HOURS) AS TOTAL_UPTIME_HOURS, avg(UPTIME_HOURS) AS AVG_UPTIME_HOURS
FROM load_machine_health
GROUP BY ALL
