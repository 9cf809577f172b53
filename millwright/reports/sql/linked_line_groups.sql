WITH RECURSIVE served AS (SELECT DISTINCT LINE_ID, MACHINE_ID FROM load_quality_defects WHERE LINE_ID IS NOT NULL),
links AS (SELECT DISTINCT a.LINE_ID AS one, b.LINE_ID AS other FROM served a JOIN served b USING (MACHINE_ID)),
reach(LINE_ID, reached) AS (
    SELECT LINE_ID, LINE_ID FROM served
    UNION SELECT LINE_ID, other FROM reach JOIN links ON one = reached
), members AS (SELECT LINE_ID, min(reached) AS GROUP_ID FROM reach GROUP BY ALL),
sizes AS (
    SELECT GROUP_ID, count(DISTINCT LINE_ID) AS GROUP_LINES, count(DISTINCT MACHINE_ID) AS GROUP_MACHINES,
           count(*) AS GROUP_DEFECTS
    FROM load_quality_defects JOIN members USING (LINE_ID) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (GROUP_ID)
