SELECT TOTAL_FAILED FROM production_cards WHERE IS_TOTAL
