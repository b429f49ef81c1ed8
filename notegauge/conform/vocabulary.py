"""Static reference data for mapping source text to standard values."""

from __future__ import annotations

from typing import NamedTuple


class Specialty(NamedTuple):
    """A specialty, its department, and the keywords that identify it in free text."""

    name: str
    department: str
    keywords: tuple[str, ...] = ()


# Specialties in keyword matching priority order.
SPECIALTIES = (
    Specialty("General Practice", "Primary Care", ("general", "family", "primary")),
    Specialty("Internal Medicine", "Internal Medicine", ("internal",)),
    Specialty("Cardiology", "Heart Center", ("cardio", "heart")),
    Specialty("Orthopedics", "Musculoskeletal", ("ortho", "bone")),
    Specialty("Neurology", "Neuro Center", ("neuro",)),
    Specialty("Dermatology", "Skin & Allergy", ("derma", "skin")),
    Specialty("Pediatrics", "Pediatrics", ("pediat",)),
    Specialty("Obstetrics", "Women's Health", ("obstet", "gynec")),
)
OTHER_SPECIALTY = Specialty("Other", "General")

# Lowercase encounter classes that count as telehealth.
TELEHEALTH_CLASSES = ("virtual", "telehealth", "phone")

# Billing code for each encounter class.
PROCEDURE_CODES = {
    "wellness": "99395",
    "ambulatory": "99214",
    "urgentcare": "99214",
    "inpatient": "99223",
    "emergency": "99285",
}
DEFAULT_PROCEDURE_CODE = "99213"

# The standard code list, as (ICD-10 code, keyword, category). If a text matches several
# keywords, the one listed first takes precedence.
STANDARD_DIAGNOSES = (
    ("I10", "Hypertension", "Chronic"),
    ("E11", "Diabetes", "Chronic"),
    ("E78", "Hyperlipidemia", "Chronic"),
    ("I25", "Coronary Heart Disease", "Chronic"),
    ("I48", "Atrial Fibrillation", "Chronic"),
    ("I50", "Heart Failure", "Chronic"),
    ("J44", "Chronic Obstructive", "Chronic"),
    ("J45", "Asthma", "Chronic"),
    ("J20", "Acute bronchitis", "Acute"),
    ("J01", "Sinusitis", "Acute"),
    ("J02", "Pharyngitis", "Acute"),
    ("H66", "Otitis media", "Acute"),
    ("M19", "Osteoarthritis", "Chronic"),
    ("M54", "Low back pain", "Acute"),
    ("S42", "Fracture", "Acute"),
    ("T14", "Laceration", "Acute"),
    ("S93", "Sprain", "Acute"),
    ("G43", "Migraine", "Chronic"),
    ("G40", "Seizure", "Chronic"),
    ("I63", "Stroke", "Acute"),
    ("D64", "Anemia", "Chronic"),
    ("F41", "Anxiety", "Chronic"),
    ("F32", "Depression", "Chronic"),
    ("E66", "Obesity", "Chronic"),
    ("N39", "Urinary tract infection", "Acute"),
    ("J18", "Pneumonia", "Acute"),
    ("L25", "Contact dermatitis", "Acute"),
    ("L30", "Eczema", "Acute"),
    ("Z34", "Pregnancy", "Preventive"),
    ("Z23", "Immunization", "Preventive"),
    ("Z00", "General examination", "Preventive"),
)

# Fallback code (general examination) for visits whose text matches no diagnosis.
DEFAULT_DIAGNOSIS_CODE = "Z00"

DEFAULT_DOSAGE = "Standard dose"
