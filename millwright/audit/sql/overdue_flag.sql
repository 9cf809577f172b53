SELECT WO_ID, STATUS, SCHEDULED_DATE,
       coalesce(STATUS IS DISTINCT FROM 'Completed' AND SCHEDULED_DATE < DATE '2024-05-01', false)::INTEGER
           AS OVERDUE_FLAG
FROM standard_workorder_versions
WHERE UPDATE_ID IS NULL
