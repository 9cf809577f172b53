"""Data quality audits of the raw logs and the effects of cleaning."""
