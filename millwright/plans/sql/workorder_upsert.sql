WITH versions AS (
    SELECT * REPLACE (
        sentinel_to_null(WO_ID) AS WO_ID, sentinel_to_null(MACHINE_ID) AS MACHINE_ID,
        sentinel_to_null(MACHINE_NAME) AS MACHINE_NAME, sentinel_to_null(WO_TYPE) AS WO_TYPE,
        sentinel_to_null(PRIORITY) AS PRIORITY, sentinel_to_null(TECHNICIAN_ID) AS TECHNICIAN_ID,
        sentinel_to_null(PARTS_USED) AS PARTS_USED, sentinel_to_null(STATUS) AS STATUS,
        sentinel_to_null(ROOT_CAUSE) AS ROOT_CAUSE)
    FROM standard_workorder_versions
), winners AS (
    SELECT * FROM versions
    WHERE WO_ID IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY WO_ID ORDER BY
        CHANGED_AT DESC, UPDATE_ID DESC, RECEIVED_AT DESC, MACHINE_ID DESC, MACHINE_NAME DESC, WO_TYPE DESC,
        PRIORITY DESC, REPORTED_DATE DESC, SCHEDULED_DATE DESC, COMPLETED_DATE DESC, TECHNICIAN_ID DESC,
        PARTS_USED DESC, LABOR_HOURS DESC, STATUS DESC, ROOT_CAUSE DESC, COST_USD DESC)
)
SELECT * EXCLUDE (RECEIVED_AT, UPDATE_ID, CHANGED_AT, WITHDRAWN),
       coalesce(STATUS IS DISTINCT FROM 'Completed' AND SCHEDULED_DATE < DATE '2024-06-01', false)::INTEGER
           AS OVERDUE_FLAG,
       UPDATE_ID AS LAST_UPDATE_ID
FROM winners
WHERE WITHDRAWN IS NOT TRUE
