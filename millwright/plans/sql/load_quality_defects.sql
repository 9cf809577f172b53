SELECT * REPLACE (
    sentinel_to_null(DEFECT_ID) AS DEFECT_ID, sentinel_to_null(SHIFT) AS SHIFT,
    sentinel_to_null(LINE_ID) AS LINE_ID, sentinel_to_null(MACHINE_ID) AS MACHINE_ID,
    sentinel_to_null(PRODUCT_TYPE) AS PRODUCT_TYPE, sentinel_to_null(DEFECT_TYPE) AS DEFECT_TYPE,
    sentinel_to_null(SEVERITY) AS SEVERITY, sentinel_to_null(INSPECTOR_ID) AS INSPECTOR_ID,
    sentinel_to_null(DISPOSITION) AS DISPOSITION, sentinel_to_null(NOTES) AS NOTES)
FROM clean_quality_defects
