"""Models built on the stored tables. Each trains only on historical data and records metrics on later data."""
