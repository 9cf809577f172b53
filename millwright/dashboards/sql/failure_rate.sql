SELECT FAILURE_RATE_PCT FROM production_cards WHERE IS_TOTAL
