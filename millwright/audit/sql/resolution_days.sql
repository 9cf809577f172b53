SELECT WO_ID, REPORTED_DATE, COMPLETED_DATE, RESOLUTION_DAYS
FROM standard_workorder_versions
WHERE UPDATE_ID IS NULL
