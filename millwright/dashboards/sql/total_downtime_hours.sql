SELECT TOTAL_DOWNTIME_HOURS FROM health_cards WHERE IS_TOTAL
