SELECT TOTAL_PRODUCED FROM production_cards WHERE IS_TOTAL
