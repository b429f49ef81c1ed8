"""Hypothesis tests, trend analysis, outlier detection and mergeable sketches."""
