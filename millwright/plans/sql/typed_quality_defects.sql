SELECT defect_id AS DEFECT_ID, parse_date(date) AS DATE, shift AS SHIFT, line_id AS LINE_ID,
       machine_id AS MACHINE_ID, product_type AS PRODUCT_TYPE, defect_type AS DEFECT_TYPE, severity AS SEVERITY,
       parse_int(units_affected) AS UNITS_AFFECTED, inspector_id AS INSPECTOR_ID, disposition AS DISPOSITION,
       parse_double(rework_hours) AS REWORK_HOURS, parse_double(cost_usd) AS COST_USD, notes AS NOTES,
       received_at AS RECEIVED_AT
FROM quality_defects_log
