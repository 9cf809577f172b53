SELECT TOTAL_COST FROM workorder_cards WHERE IS_TOTAL
