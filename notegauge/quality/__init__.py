"""Encounter cleaning, and data quality checks on all tables before and after cleaning."""
