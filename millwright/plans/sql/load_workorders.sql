SELECT * REPLACE (
    sentinel_to_null(WO_ID) AS WO_ID, sentinel_to_null(MACHINE_ID) AS MACHINE_ID,
    sentinel_to_null(MACHINE_NAME) AS MACHINE_NAME, sentinel_to_null(WO_TYPE) AS WO_TYPE,
    sentinel_to_null(PRIORITY) AS PRIORITY, sentinel_to_null(TECHNICIAN_ID) AS TECHNICIAN_ID,
    sentinel_to_null(PARTS_USED) AS PARTS_USED, sentinel_to_null(STATUS) AS STATUS,
    sentinel_to_null(ROOT_CAUSE) AS ROOT_CAUSE)
FROM clean_workorders
