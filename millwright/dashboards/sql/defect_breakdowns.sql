SELECT 'DEFECT_TYPE' AS DIMENSION, DEFECT_TYPE AS LABEL, DEFECT_COUNT, SHARE_PCT FROM defects_by_type
UNION ALL SELECT 'MACHINE_ID', * FROM defects_by_machine
UNION ALL SELECT 'SEVERITY', * FROM severity_breakdown
