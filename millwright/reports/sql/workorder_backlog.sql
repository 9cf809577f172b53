WITH order_days AS (
    SELECT *, unnest(generate_series(DATE '2023-11-01', DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS DATE
    FROM load_workorders
), judged AS (
    SELECT *, REPORTED_DATE <= DATE AND (STATUS IS DISTINCT FROM 'Completed' OR DATE < COMPLETED_DATE) AS is_open
    FROM order_days
)
SELECT DATE, PRIORITY, count(*) FILTER (is_open) AS OPEN_ORDERS,
       count(*) FILTER (is_open AND SCHEDULED_DATE < DATE) AS OVERDUE_ORDERS,
       avg(DATE - REPORTED_DATE) FILTER (is_open) AS AVG_AGE_DAYS
FROM judged
GROUP BY ALL
