"""Batch ETL jobs: cleaning, refreshes, exports, ingestion, merges and database loads."""
