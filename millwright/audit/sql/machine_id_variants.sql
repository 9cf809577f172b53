WITH mentions AS (
    SELECT MACHINE_ID FROM load_machine_health
    UNION ALL SELECT MACHINE_ID FROM load_workorders
    UNION ALL SELECT MACHINE_ID FROM load_quality_defects
)
SELECT *, first(MACHINE_ID) OVER alike AS USUAL_ID, first(ROW_COUNT) OVER alike AS USUAL_ROW_COUNT
FROM (SELECT MACHINE_ID, count(*) AS ROW_COUNT FROM mentions GROUP BY ALL)
WINDOW alike AS (PARTITION BY upper(trim_white(MACHINE_ID)) ORDER BY ROW_COUNT DESC, MACHINE_ID)
QUALIFY MACHINE_ID <> USUAL_ID
