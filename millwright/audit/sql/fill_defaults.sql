SELECT * REPLACE (
    coalesce(SHIFT, 'Unknown') AS SHIFT, coalesce(ERROR_CODE, 'None') AS ERROR_CODE, coalesce(NOTES, '') AS NOTES)
FROM raw_machine_health
