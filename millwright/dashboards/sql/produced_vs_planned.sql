SELECT LINE_ID, sum(UNITS_PRODUCED)::BIGINT AS UNITS_PRODUCED, sum(UNITS_PLANNED)::BIGINT AS UNITS_PLANNED
FROM load_production_output
GROUP BY ALL
