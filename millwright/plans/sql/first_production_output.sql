-- The cleaned rows, each with the time at which it first arrived.
SELECT * EXCLUDE (RECEIVED_AT) REPLACE (
           standard_label(SHIFT) AS SHIFT, standard_label(LINE_ID) AS LINE_ID,
           standard_label(PRODUCT_TYPE) AS PRODUCT_TYPE, coalesce(NOTES, '') AS NOTES),
       min(RECEIVED_AT) AS FIRST_RECEIVED_AT
FROM rated_production_output
GROUP BY ALL
