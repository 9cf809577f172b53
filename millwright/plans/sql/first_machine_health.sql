-- The cleaned rows, each with the time at which it first arrived.
SELECT * EXCLUDE (RECEIVED_AT), min(RECEIVED_AT) AS FIRST_RECEIVED_AT FROM standard_machine_health GROUP BY ALL
