SELECT * EXCLUDE (FIRST_RECEIVED_AT) FROM first_quality_defects
