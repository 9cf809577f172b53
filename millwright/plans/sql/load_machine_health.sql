SELECT * REPLACE (
    sentinel_to_null(LOG_ID) AS LOG_ID, sentinel_to_null(MACHINE_ID) AS MACHINE_ID,
    sentinel_to_null(MACHINE_NAME) AS MACHINE_NAME, sentinel_to_null(LOCATION) AS LOCATION,
    sentinel_to_null(SHIFT) AS SHIFT, sentinel_to_null(STATUS) AS STATUS,
    sentinel_to_null(ERROR_CODE) AS ERROR_CODE, sentinel_to_null(OPERATOR_ID) AS OPERATOR_ID,
    sentinel_to_null(NOTES) AS NOTES)
FROM clean_machine_health
