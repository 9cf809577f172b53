SELECT * REPLACE (
           standard_label(MACHINE_NAME) AS MACHINE_NAME, standard_label(WO_TYPE) AS WO_TYPE,
           standard_label(PRIORITY) AS PRIORITY, standard_label(PARTS_USED) AS PARTS_USED,
           standard_label(STATUS) AS STATUS, coalesce(ROOT_CAUSE, 'Under Investigation') AS ROOT_CAUSE),
       (COMPLETED_DATE - REPORTED_DATE)::INTEGER AS RESOLUTION_DAYS
FROM typed_workorder_versions
