SELECT TOTAL_COST, REWORK_ONLY_COST FROM quality_cards WHERE IS_TOTAL
