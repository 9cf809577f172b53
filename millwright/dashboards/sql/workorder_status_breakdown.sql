SELECT STATUS, count(*) AS WO_COUNT, count(*) / sum(count(*)) OVER () * 100 AS SHARE_PCT
FROM load_workorders
GROUP BY STATUS
