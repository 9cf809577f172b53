-- The rows of the log (with a null UPDATE_ID) and of the updates.
SELECT wo_id AS WO_ID, machine_id AS MACHINE_ID, machine_name AS MACHINE_NAME, wo_type AS WO_TYPE,
       priority AS PRIORITY, parse_date(reported_date) AS REPORTED_DATE,
       parse_date(scheduled_date) AS SCHEDULED_DATE, parse_date(completed_date) AS COMPLETED_DATE,
       technician_id AS TECHNICIAN_ID, parts_used AS PARTS_USED, parse_double(labor_hours) AS LABOR_HOURS,
       status AS STATUS, root_cause AS ROOT_CAUSE, parse_double(cost_usd) AS COST_USD,
       received_at AS RECEIVED_AT, update_id AS UPDATE_ID, changed_at AS CHANGED_AT, withdrawn AS WITHDRAWN
FROM (SELECT * FROM maintenance_workorders_log UNION ALL BY NAME SELECT * FROM workorder_updates)
