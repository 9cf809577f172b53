SELECT * EXCLUDE (RECEIVED_AT, UPDATE_ID, CHANGED_AT, WITHDRAWN) REPLACE (
    nullif(WO_ID, '') AS WO_ID, nullif(MACHINE_ID, '') AS MACHINE_ID, nullif(MACHINE_NAME, '') AS MACHINE_NAME,
    nullif(WO_TYPE, '') AS WO_TYPE, nullif(PRIORITY, '') AS PRIORITY,
    nullif(TECHNICIAN_ID, '') AS TECHNICIAN_ID, nullif(PARTS_USED, '') AS PARTS_USED,
    nullif(STATUS, '') AS STATUS, nullif(ROOT_CAUSE, '') AS ROOT_CAUSE)
FROM typed_workorder_versions
WHERE UPDATE_ID IS NULL
