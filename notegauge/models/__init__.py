"""Models of note quality, missed targets and audit outcomes, fitted on aggregates."""

from datetime import date

# Predictive models train on data before this date and score data on or after it.
DEFAULT_CUTOFF = date(2025, 1, 1)
