"""Datasets for the interactive dashboard and the management report. Contains no rendering code."""
