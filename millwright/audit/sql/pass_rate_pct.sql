SELECT RECORD_ID, UNITS_PRODUCED, UNITS_FAILED, PASS_RATE_PCT FROM rated_production_output
