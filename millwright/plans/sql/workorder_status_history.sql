WITH changes AS (
    SELECT DISTINCT WO_ID, CHANGED_AT, UPDATE_ID, if(WITHDRAWN, 'Withdrawn', sentinel_to_null(STATUS)) AS STATE
    FROM standard_workorder_versions
    WHERE UPDATE_ID IS NOT NULL AND sentinel_to_null(WO_ID) IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY WO_ID ORDER BY CHANGED_AT, UPDATE_ID) AS n,
           n - row_number() OVER (PARTITION BY WO_ID, STATE ORDER BY CHANGED_AT, UPDATE_ID) AS island
    FROM changes
)
SELECT WO_ID, (row_number() OVER runs)::INTEGER AS VERSION_NO, STATE, min(CHANGED_AT) AS VALID_FROM,
       lead(min(CHANGED_AT)) OVER runs AS VALID_TO, count(*) AS UPDATE_COUNT
FROM numbered
GROUP BY WO_ID, STATE, island
WINDOW runs AS (PARTITION BY WO_ID ORDER BY min(n))
