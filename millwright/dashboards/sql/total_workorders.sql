SELECT TOTAL_WORKORDERS FROM workorder_cards WHERE IS_TOTAL
