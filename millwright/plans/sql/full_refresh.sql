WITH stored AS (
    SELECT TABLE_NAME, max(ROW_COUNT) AS ROWS_STORED, sum(NULL_COUNT)::BIGINT AS NULL_CELLS
    FROM stored_columns GROUP BY ALL
)
SELECT TABLE_NAME, ROWS_BEFORE, ROWS_AFTER, ROWS_BEFORE - ROWS_AFTER AS ROWS_DROPPED, ROWS_STORED, NULL_CELLS
FROM cleaning_audit JOIN stored USING (TABLE_NAME)
