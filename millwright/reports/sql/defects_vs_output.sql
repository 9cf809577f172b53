WITH p AS (
    SELECT struct_pack(DATE, SHIFT, LINE_ID, PRODUCT_TYPE) AS run, count(*) AS n,
           sum(UNITS_PRODUCED)::BIGINT AS UNITS_PRODUCED, sum(UNITS_FAILED)::BIGINT AS UNITS_FAILED
    FROM load_production_output GROUP BY ALL
), d AS (
    SELECT struct_pack(DATE, SHIFT, LINE_ID, PRODUCT_TYPE) AS run, count(*) AS n,
           sum(UNITS_AFFECTED)::BIGINT AS UNITS_AFFECTED
    FROM load_quality_defects GROUP BY ALL
)
SELECT unnest(run), coalesce(p.n, 0) AS RECORDS, coalesce(d.n, 0) AS DEFECT_COUNT, UNITS_PRODUCED, UNITS_FAILED,
       UNITS_AFFECTED, UNITS_AFFECTED / nullif(UNITS_PRODUCED, 0) * 1000 AS AFFECTED_PER_1000
FROM p FULL JOIN d USING (run)
