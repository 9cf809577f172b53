SELECT *, round_even((UNITS_PRODUCED::DOUBLE - UNITS_FAILED) / nullif(UNITS_PRODUCED, 0) * 100 * 100, 0) / 100
           AS PASS_RATE_PCT,
       round_even(UNITS_PRODUCED::DOUBLE / nullif(UNITS_PLANNED, 0) * 100 * 100, 0) / 100 AS EFFICIENCY_PCT
FROM reject_invalid_rows
