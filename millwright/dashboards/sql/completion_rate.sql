SELECT COMPLETION_PCT FROM workorder_cards WHERE IS_TOTAL
