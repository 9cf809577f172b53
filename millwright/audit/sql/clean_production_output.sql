SELECT * EXCLUDE (FIRST_RECEIVED_AT) FROM first_production_output
