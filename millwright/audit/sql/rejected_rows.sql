SELECT 'machine_health' AS TABLE_NAME, 'missing_machine' AS REASON, log_id AS ROW_ID, date AS RAW_DATE,
       operator_id AS OPERATOR_ID, received_at AS RECEIVED_AT
FROM machine_health_log
WHERE machine_id IS NULL
UNION ALL
SELECT 'production_output', 'failed_above_produced', record_id, date, operator_id, received_at
FROM production_output_log
WHERE parse_int(units_failed) > parse_int(units_produced)
