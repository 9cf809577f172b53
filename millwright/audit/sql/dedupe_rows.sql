SELECT * EXCLUDE (RECEIVED_AT), count(*) AS RAW_ROWS FROM standard_machine_health GROUP BY ALL
