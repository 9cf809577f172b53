WITH evidence AS (SELECT WO_ID, MACHINE_ID, STATUS, REPORTED_DATE, SCHEDULED_DATE, COMPLETED_DATE FROM load_workorders)
SELECT *, 'completed_without_date' AS PROBLEM FROM evidence WHERE STATUS = 'Completed' AND COMPLETED_DATE IS NULL
UNION ALL SELECT *, 'dated_but_not_completed' FROM evidence
          WHERE STATUS IS DISTINCT FROM 'Completed' AND COMPLETED_DATE IS NOT NULL
UNION ALL SELECT *, 'completed_before_reported' FROM evidence WHERE COMPLETED_DATE < REPORTED_DATE
UNION ALL SELECT *, 'scheduled_before_reported' FROM evidence WHERE SCHEDULED_DATE < REPORTED_DATE
