SELECT DEFECT_ID, SEVERITY, SEVERITY_SCORE FROM scored_quality_defects
