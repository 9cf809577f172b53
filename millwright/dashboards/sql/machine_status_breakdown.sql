SELECT STATUS, count(*) AS LOG_COUNT, count(*) / sum(count(*)) OVER () * 100 AS SHARE_PCT
FROM load_machine_health
GROUP BY STATUS
