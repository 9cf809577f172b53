SELECT STATUS, PRIORITY, count(*) AS WO_COUNT, sum(OVERDUE_FLAG)::BIGINT AS OVERDUE_WORKORDERS,
       coalesce(sum(COST_USD), 0) AS TOTAL_COST
FROM workorder_upsert
GROUP BY ALL
