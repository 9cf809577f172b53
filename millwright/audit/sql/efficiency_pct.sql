SELECT RECORD_ID, UNITS_PLANNED, UNITS_PRODUCED, EFFICIENCY_PCT FROM rated_production_output
