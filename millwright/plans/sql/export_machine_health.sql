SELECT * EXCLUDE (RECEIVED_AT) REPLACE (
    nullif(LOG_ID, '') AS LOG_ID, nullif(MACHINE_ID, '') AS MACHINE_ID,
    nullif(MACHINE_NAME, '') AS MACHINE_NAME, nullif(LOCATION, '') AS LOCATION, nullif(SHIFT, '') AS SHIFT,
    nullif(STATUS, '') AS STATUS, nullif(ERROR_CODE, '') AS ERROR_CODE, nullif(OPERATOR_ID, '') AS OPERATOR_ID,
    nullif(NOTES, '') AS NOTES)
FROM typed_machine_health
WHERE MACHINE_ID IS NOT NULL
