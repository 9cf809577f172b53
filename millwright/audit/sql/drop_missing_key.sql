SELECT * FROM raw_machine_health WHERE MACHINE_ID IS NOT NULL
