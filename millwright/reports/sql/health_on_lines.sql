-- Each health row once for every line that its machine was assigned to on its date.
WITH labelled AS (SELECT * REPLACE (standard_label(line_id) AS line_id) FROM machine_line_assignments),
served AS (
    SELECT DISTINCT h.MACHINE_ID, h.DATE, sentinel_to_null(a.line_id) AS LINE_ID
    FROM load_machine_health h JOIN labelled a ON a.machine_id = h.MACHINE_ID
    WHERE h.DATE BETWEEN coalesce(a.valid_from, h.DATE) AND coalesce(a.valid_to, h.DATE)
)
SELECT * FROM load_machine_health JOIN served USING (MACHINE_ID, DATE) WHERE LINE_ID IS NOT NULL
