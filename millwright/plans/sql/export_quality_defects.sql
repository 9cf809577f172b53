SELECT * EXCLUDE (RECEIVED_AT) REPLACE (
    nullif(DEFECT_ID, '') AS DEFECT_ID, nullif(SHIFT, '') AS SHIFT, nullif(LINE_ID, '') AS LINE_ID,
    nullif(MACHINE_ID, '') AS MACHINE_ID, nullif(PRODUCT_TYPE, '') AS PRODUCT_TYPE,
    nullif(DEFECT_TYPE, '') AS DEFECT_TYPE, nullif(SEVERITY, '') AS SEVERITY,
    nullif(INSPECTOR_ID, '') AS INSPECTOR_ID, nullif(DISPOSITION, '') AS DISPOSITION,
    nullif(NOTES, '') AS NOTES)
FROM typed_quality_defects
