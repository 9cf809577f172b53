"""Readers for raw logs, uploaded workbooks and delivered CSV files."""
