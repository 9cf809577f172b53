"""Default reporting period for the built-in queries."""

from datetime import date

FIRST_DAY = date(2023, 11, 1)
LAST_DAY = date(2024, 4, 30)

# As-of dates for overdue work orders: the day after the period ends, or a month later once updates are merged.
AS_OF = date(2024, 5, 1)
UPDATES_AS_OF = date(2024, 6, 1)

# As-of date of the previous monthly refresh.
EARLIER_AS_OF = date(2024, 4, 1)

# Train/test cutoffs: models are trained on data before these dates and evaluated on the rest.
HOLDOUT_START = date(2024, 4, 1)
FORECAST_START = date(2024, 4, 17)
