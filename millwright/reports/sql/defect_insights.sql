SELECT DIMENSION, LABEL AS TOP_VALUE, DEFECT_COUNT, SHARE_PCT,
       printf('The leading %s is %s, with %.2f%% of all incidents.',
              replace(replace(lower(DIMENSION), '_id', ''), '_', ' '), LABEL, round(SHARE_PCT, 2)) AS INSIGHT
FROM defect_breakdowns
WHERE LABEL IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY DIMENSION ORDER BY DEFECT_COUNT DESC, LABEL) = 1
