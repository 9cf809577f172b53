WITH due AS (SELECT DISTINCT WO_ID, MACHINE_ID, SCHEDULED_DATE FROM load_workorders WHERE OVERDUE_FLAG = 1)
SELECT due.*, (DATE '2024-05-01' - SCHEDULED_DATE)::INTEGER AS DAYS_OVERDUE,
       count(*) FILTER (STATUS = 'Down') AS DOWN_COUNT, coalesce(sum(DOWNTIME_HOURS), 0) AS DOWNTIME_HOURS
FROM due LEFT JOIN load_machine_health h
    ON h.MACHINE_ID = due.MACHINE_ID AND h.DATE > SCHEDULED_DATE AND h.DATE < DATE '2024-05-01'
GROUP BY ALL
