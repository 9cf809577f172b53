SELECT record_id AS RECORD_ID, parse_date(date) AS DATE, shift AS SHIFT, line_id AS LINE_ID,
       product_type AS PRODUCT_TYPE, parse_int(units_planned) AS UNITS_PLANNED,
       parse_int(units_produced) AS UNITS_PRODUCED, parse_int(units_failed) AS UNITS_FAILED,
       operator_id AS OPERATOR_ID, parse_double(cycle_time_min) AS CYCLE_TIME_MIN, notes AS NOTES,
       received_at AS RECEIVED_AT
FROM production_output_log
