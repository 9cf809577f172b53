SELECT TOTAL_UNITS_AFFECTED FROM quality_cards WHERE IS_TOTAL
