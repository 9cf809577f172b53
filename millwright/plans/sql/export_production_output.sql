SELECT * EXCLUDE (RECEIVED_AT) REPLACE (
    nullif(RECORD_ID, '') AS RECORD_ID, nullif(SHIFT, '') AS SHIFT, nullif(LINE_ID, '') AS LINE_ID,
    nullif(PRODUCT_TYPE, '') AS PRODUCT_TYPE, nullif(OPERATOR_ID, '') AS OPERATOR_ID,
    nullif(NOTES, '') AS NOTES)
FROM typed_production_output
