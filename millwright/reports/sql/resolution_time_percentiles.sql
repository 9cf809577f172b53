SELECT WO_TYPE, PRIORITY, len(spans) AS WO_COUNT, spans[(len(spans) + 1) // 2] AS P50_DAYS,
       spans[(len(spans) * 9 + 9) // 10] AS P90_DAYS, spans[-1] AS MAX_DAYS
FROM (
    SELECT WO_TYPE, PRIORITY, list_sort(list(RESOLUTION_DAYS)) AS spans
    FROM load_workorders WHERE STATUS = 'Completed' AND RESOLUTION_DAYS >= 0 GROUP BY ALL
)
