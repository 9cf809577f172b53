WITH mentions AS (
    SELECT 'health' AS log, MACHINE_ID, MACHINE_NAME, LOCATION, DATE FROM load_machine_health
    UNION ALL BY NAME SELECT 'workorders' AS log, MACHINE_ID, MACHINE_NAME FROM load_workorders
    UNION ALL BY NAME SELECT 'defects' AS log, MACHINE_ID FROM load_quality_defects
), counted AS (
    SELECT *, count(MACHINE_NAME) OVER (PARTITION BY MACHINE_ID, MACHINE_NAME) AS named,
           count(LOCATION) OVER (PARTITION BY MACHINE_ID, LOCATION) AS placed
    FROM mentions WHERE MACHINE_ID IS NOT NULL
)
SELECT MACHINE_ID, first(MACHINE_NAME ORDER BY named DESC, MACHINE_NAME) AS MACHINE_NAME,
       first(LOCATION ORDER BY placed DESC, LOCATION) AS LOCATION, count(DISTINCT MACHINE_NAME) AS NAME_COUNT,
       min(DATE) AS FIRST_LOGGED, max(DATE) AS LAST_LOGGED, bool_or(log = 'health') AS IN_HEALTH,
       bool_or(log = 'workorders') AS IN_WORKORDERS, bool_or(log = 'defects') AS IN_DEFECTS
FROM counted
GROUP BY MACHINE_ID
