SELECT DATE, sum(UNITS_PRODUCED)::BIGINT AS UNITS_PRODUCED FROM load_production_output GROUP BY ALL
