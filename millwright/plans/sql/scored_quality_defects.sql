SELECT * REPLACE (
           standard_label(SHIFT) AS SHIFT, standard_label(LINE_ID) AS LINE_ID,
           standard_label(PRODUCT_TYPE) AS PRODUCT_TYPE, standard_label(DEFECT_TYPE) AS DEFECT_TYPE,
           standard_label(SEVERITY) AS SEVERITY, standard_label(DISPOSITION) AS DISPOSITION,
           coalesce(NOTES, '') AS NOTES),
       coalesce(list_position(['Minor', 'Major', 'Critical'], standard_label(SEVERITY)), 0) AS SEVERITY_SCORE
FROM impute_when
