SELECT * REPLACE (
    sentinel_to_null(RECORD_ID) AS RECORD_ID, sentinel_to_null(SHIFT) AS SHIFT,
    sentinel_to_null(LINE_ID) AS LINE_ID, sentinel_to_null(PRODUCT_TYPE) AS PRODUCT_TYPE,
    sentinel_to_null(OPERATOR_ID) AS OPERATOR_ID, sentinel_to_null(NOTES) AS NOTES)
FROM first_production_output
