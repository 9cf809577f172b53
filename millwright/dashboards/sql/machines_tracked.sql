SELECT TOTAL_MACHINES FROM health_cards WHERE IS_TOTAL
