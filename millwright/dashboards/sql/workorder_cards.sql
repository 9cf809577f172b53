SELECT grouping(PRIORITY) = 1 AS IS_TOTAL, PRIORITY,
       count(*) AS TOTAL_WORKORDERS, count(*) FILTER (OVERDUE_FLAG = 1) AS OVERDUE_WORKORDERS,
       sum(COST_USD) AS TOTAL_COST, count(*) FILTER (STATUS = 'Completed') / nullif(count(*), 0) * 100 AS COMPLETION_PCT
FROM load_workorders
GROUP BY ROLLUP (PRIORITY)
