SELECT 'STATUS' AS DIMENSION, STATUS AS LABEL, WO_COUNT, SHARE_PCT FROM workorder_status_breakdown
UNION ALL SELECT 'WO_TYPE', * FROM workorders_by_type
