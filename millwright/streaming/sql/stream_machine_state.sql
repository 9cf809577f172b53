WITH entries AS (
    SELECT MACHINE_ID, DATE, sentinel_to_null(LOG_ID) AS entry, standard_label(STATUS) AS label,
           list_position(['Morning', 'Evening', 'Night'], standard_label(SHIFT)) AS shift_no
    FROM typed_machine_health
    WHERE sentinel_to_null(MACHINE_ID) IS NOT NULL AND DATE <= RECEIVED_AT::DATE
)
SELECT MACHINE_ID, DATE, entry AS LOG_ID, sentinel_to_null(label) AS STATUS,
       max(DATE) FILTER (label = 'Down') OVER (PARTITION BY MACHINE_ID) AS LAST_DOWN_DATE,
       max(DATE) FILTER (label = 'Running') OVER (PARTITION BY MACHINE_ID) AS LAST_RUNNING_DATE
FROM entries
QUALIFY row_number() OVER (PARTITION BY MACHINE_ID ORDER BY DATE DESC, shift_no DESC, LOG_ID DESC, STATUS DESC) = 1
