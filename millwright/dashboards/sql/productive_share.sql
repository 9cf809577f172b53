SELECT PRODUCTIVE_LOG_PCT, PRODUCTIVE_HOURS_PCT FROM health_cards WHERE IS_TOTAL
