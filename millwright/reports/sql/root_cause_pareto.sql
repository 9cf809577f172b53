SELECT *, row_number() OVER ranks AS COST_RANK,
       sum(TOTAL_COST) OVER ranks / sum(TOTAL_COST) OVER () * 100 AS CUMULATIVE_PCT
FROM (
    SELECT ROOT_CAUSE, PARTS_USED, count(*) AS WO_COUNT, sum(COST_USD) AS TOTAL_COST
    FROM load_workorders WHERE COST_USD > 0 GROUP BY ALL
)
WINDOW ranks AS (ORDER BY round(TOTAL_COST, 2) DESC, ROOT_CAUSE NULLS FIRST, PARTS_USED NULLS FIRST)
