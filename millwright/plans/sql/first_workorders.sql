-- The cleaned rows, each with the time at which it first arrived.
SELECT * EXCLUDE (RECEIVED_AT, UPDATE_ID, CHANGED_AT, WITHDRAWN),
       coalesce(STATUS IS DISTINCT FROM 'Completed' AND SCHEDULED_DATE < DATE '2024-05-01', false)::INTEGER
           AS OVERDUE_FLAG,
       min(RECEIVED_AT) AS FIRST_RECEIVED_AT
FROM standard_workorder_versions
WHERE UPDATE_ID IS NULL
GROUP BY ALL
