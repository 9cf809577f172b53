WITH counts AS (
    SELECT 'machine_health' AS TABLE_NAME,
           coalesce(sum(n), 0) AS raw, coalesce(sum(n) FILTER (kept), 0) AS kept_rows,
           count(*) FILTER (kept) AS spellings, (SELECT count(*) FROM clean_machine_health) AS cleaned
    FROM (SELECT * EXCLUDE (received_at), machine_id IS NOT NULL AS kept,
                 count(*) AS n FROM machine_health_log GROUP BY ALL)
    UNION ALL
    SELECT 'production_output' AS TABLE_NAME,
           coalesce(sum(n), 0) AS raw, coalesce(sum(n) FILTER (kept), 0) AS kept_rows,
           count(*) FILTER (kept) AS spellings, (SELECT count(*) FROM clean_production_output) AS cleaned
    FROM (SELECT * EXCLUDE (received_at), (parse_int(units_failed) > parse_int(units_produced)) IS NOT TRUE AS kept,
                 count(*) AS n FROM production_output_log GROUP BY ALL)
    UNION ALL
    SELECT 'maintenance_workorders' AS TABLE_NAME,
           coalesce(sum(n), 0) AS raw, coalesce(sum(n) FILTER (kept), 0) AS kept_rows,
           count(*) FILTER (kept) AS spellings, (SELECT count(*) FROM clean_workorders) AS cleaned
    FROM (SELECT * EXCLUDE (received_at), true AS kept,
                 count(*) AS n FROM maintenance_workorders_log GROUP BY ALL)
    UNION ALL
    SELECT 'quality_defects' AS TABLE_NAME,
           coalesce(sum(n), 0) AS raw, coalesce(sum(n) FILTER (kept), 0) AS kept_rows,
           count(*) FILTER (kept) AS spellings, (SELECT count(*) FROM clean_quality_defects) AS cleaned
    FROM (SELECT * EXCLUDE (received_at), true AS kept,
                 count(*) AS n FROM quality_defects_log GROUP BY ALL)
)
SELECT TABLE_NAME, raw::BIGINT AS ROWS_BEFORE,
       if(TABLE_NAME = 'machine_health', raw - kept_rows, 0)::BIGINT AS MISSING_KEY,
       if(TABLE_NAME = 'production_output', raw - kept_rows, 0)::BIGINT AS INVALID,
       (kept_rows - spellings)::BIGINT AS EXACT_REPEATS, spellings - cleaned AS RESPELLED_REPEATS, cleaned AS ROWS_AFTER
FROM counts
