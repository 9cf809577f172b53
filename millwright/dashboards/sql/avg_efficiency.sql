SELECT AVG_EFFICIENCY_PCT FROM production_cards WHERE IS_TOTAL
