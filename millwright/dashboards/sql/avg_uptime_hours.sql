SELECT AVG_UPTIME_HOURS FROM health_cards WHERE IS_TOTAL
