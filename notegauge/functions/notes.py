"""Single source of truth for the business rules on encounters and their notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notegauge.functions import ColumnOrName, labels, text

QUALITY_COLUMN = "note_quality_score"
TURNAROUND_COLUMN = "note_turnaround_minutes"
SCORE_COLUMNS = (QUALITY_COLUMN, TURNAROUND_COLUMN)

IN_PERSON = "In-Person"
TELEHEALTH = "Telehealth"

MAX_TURNAROUND_MINUTES = 300

# Target note turnaround time per specialty, in minutes.
TURNAROUND_TARGETS = {
    "General Practice": 40,
    "Internal Medicine": 45,
    "Cardiology": 60,
    "Orthopedics": 55,
    "Neurology": 55,
    "Dermatology": 35,
    "Pediatrics": 38,
    "Obstetrics": 50,
    "Other": 45,
}
DEFAULT_TURNAROUND_TARGET = 45


def turnaround_target(specialty: ColumnOrName = "specialty") -> Column:
    """Return the specialty's target in minutes, or the default if it is unmapped or null."""
    return labels.map_by_value(specialty, TURNAROUND_TARGETS, DEFAULT_TURNAROUND_TARGET)


def normalize_encounter_type() -> Column:
    """Trim and title-case the encounter type, short-circuiting for the two canonical values."""
    raw_type = F.col("encounter_type")
    return F.when(raw_type.isin(IN_PERSON, TELEHEALTH), raw_type).otherwise(
        text.title_case(text.strip(raw_type))
    )


def has_encounter_date() -> Column:
    """Check whether the encounter date is non-null."""
    return F.col("encounter_date").isNotNull()


def has_positive_turnaround() -> Column:
    """Check whether the note's turnaround time is positive."""
    return F.col(TURNAROUND_COLUMN) > 0


def has_quality_and_turnaround() -> Column:
    """Check whether the note has both a quality score and a positive turnaround time."""
    return F.col(QUALITY_COLUMN).isNotNull() & has_positive_turnaround()


def has_valid_turnaround() -> Column:
    """Check whether the turnaround time is between 0 and ``MAX_TURNAROUND_MINUTES``, inclusive."""
    return F.col(TURNAROUND_COLUMN).between(0, MAX_TURNAROUND_MINUTES)


def is_completed() -> Column:
    """Check whether the note status is exactly 'Completed'."""
    return F.col("notes_status") == "Completed"


def is_finished() -> Column:
    """Check whether the note status is 'Completed' or 'Reviewed'."""
    return F.col("notes_status").isin("Completed", "Reviewed")


def is_telehealth() -> Column:
    """Check whether the encounter type is exactly 'Telehealth'; false for null."""
    return F.col("encounter_type").eqNullSafe(TELEHEALTH)


def is_chronic(category_col: str = "category") -> Column:
    """Check whether the diagnosis category is exactly 'Chronic'; false for null."""
    return F.col(category_col).eqNullSafe("Chronic")


def is_downgrade() -> Column:
    """Check whether the audit lowered the note's score; null if either score is null."""
    return F.col("revised_score") < F.col("original_score")
