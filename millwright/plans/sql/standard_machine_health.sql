SELECT * REPLACE (
    standard_label(MACHINE_NAME) AS MACHINE_NAME, standard_label(LOCATION) AS LOCATION,
    CASE WHEN SHIFT IS NULL THEN 'Unknown' ELSE standard_label(SHIFT) END AS SHIFT,
    standard_label(STATUS) AS STATUS, coalesce(ERROR_CODE, 'None') AS ERROR_CODE, coalesce(NOTES, '') AS NOTES)
FROM typed_machine_health
WHERE MACHINE_ID IS NOT NULL
