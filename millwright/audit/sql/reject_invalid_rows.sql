SELECT * FROM typed_production_output WHERE (UNITS_FAILED > UNITS_PRODUCED) IS NOT TRUE
