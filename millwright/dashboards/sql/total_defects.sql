SELECT TOTAL_DEFECTS FROM quality_cards WHERE IS_TOTAL
