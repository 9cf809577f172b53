WITH logged AS (
    SELECT MACHINE_ID, DATE, count(*) FILTER (STATUS = 'Down') > 0 AS down,
           coalesce(sum(DOWNTIME_HOURS) FILTER (STATUS = 'Down'), 0) AS lost
    FROM load_machine_health WHERE MACHINE_ID IS NOT NULL AND DATE IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, sum((NOT down)::INTEGER) OVER timeline AS episode, lead(DATE) OVER timeline AS next_date
    FROM logged WINDOW timeline AS (PARTITION BY MACHINE_ID ORDER BY DATE)
)
SELECT MACHINE_ID, min(DATE) AS START_DATE, max(DATE) AS END_DATE, count(*) AS DOWN_DAYS,
       sum(lost) AS DOWNTIME_HOURS, last(next_date ORDER BY DATE) AS RECOVERED_DATE
FROM marked
WHERE down
GROUP BY MACHINE_ID, episode
