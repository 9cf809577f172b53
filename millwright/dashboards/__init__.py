"""Datasets for the four operations dashboards."""
