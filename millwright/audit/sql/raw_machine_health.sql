SELECT log_id AS LOG_ID, machine_id AS MACHINE_ID, machine_name AS MACHINE_NAME, location AS LOCATION,
       date AS DATE, shift AS SHIFT, status AS STATUS, uptime_hours AS UPTIME_HOURS,
       downtime_hours AS DOWNTIME_HOURS, error_code AS ERROR_CODE, operator_id AS OPERATOR_ID,
       notes AS NOTES, received_at AS RECEIVED_AT
FROM machine_health_log
