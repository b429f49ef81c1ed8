"""Schemas of all tables read by the jobs. The first column of each table is its key."""

from __future__ import annotations

_ENCOUNTER_COLUMNS = {
    "encounter_id": "bigint",
    "patient_id": "bigint",
    "provider_id": "bigint",
    "encounter_date": "timestamp_ntz",
    "encounter_type": "string",
    "diagnosis_code": "string",
    "procedure_code": "string",
    "notes_status": "string",
    "note_turnaround_minutes": "double",
    "note_quality_score": "double",
}

COLUMNS: dict[str, dict[str, str]] = {
    "encounters": _ENCOUNTER_COLUMNS,
    "patients": {
        "patient_id": "bigint",
        "name": "string",
        "date_of_birth": "date",
        "gender": "string",
        "insurance_type": "string",
        "registered_date": "date",
        "zip_code": "string",
        "city": "string",
        "state": "string",
    },
    "providers": {
        "provider_id": "bigint",
        "name": "string",
        "specialty": "string",
        "department": "string",
        "hire_date": "date",
    },
    "scribes": {
        "scribe_id": "bigint",
        "name": "string",
        "experience_months": "int",
        "shift": "string",
        "hire_date": "date",
    },
    "diagnoses": {
        "diagnosis_id": "bigint",
        "icd_code": "string",
        "description": "string",
        "category": "string",
    },
    "scribe_activity": {
        "activity_id": "bigint",
        "scribe_id": "bigint",
        "encounter_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "edits_count": "int",
        "quality_score": "double",
    },
    "quality_audit_log": {
        "audit_id": "bigint",
        "encounter_id": "bigint",
        "auditor_id": "bigint",
        "original_score": "double",
        "revised_score": "double",
        "audit_date": "date",
        "finding_category": "string",
    },
    "prescriptions": {
        "prescription_id": "bigint",
        "encounter_id": "bigint",
        "patient_id": "bigint",
        "medication_name": "string",
        "dosage": "string",
        "prescribed_date": "date",
        "duration_days": "int",
    },
    "cleaned_encounters": {
        **_ENCOUNTER_COLUMNS,
        "month": "string",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "hour": "int",
    },
    "source_encounters": {
        "encounter_uid": "string",
        "start_text": "string",
        "patient_uid": "string",
        "provider_uid": "string",
        "encounter_class": "string",
        "description": "string",
        "reason_description": "string",
    },
    "source_conditions": {
        "line_no": "bigint",
        "encounter_uid": "string",
        "patient_uid": "string",
        "condition_code": "string",
        "description": "string",
    },
    "source_medications": {
        "line_no": "bigint",
        "encounter_uid": "string",
        "patient_uid": "string",
        "start_text": "string",
        "description": "string",
    },
    "source_patients": {
        "patient_uid": "string",
        "first_name": "string",
        "last_name": "string",
        "birthdate": "string",
        "gender": "string",
        "zip": "string",
        "city": "string",
        "state": "string",
    },
    "source_providers": {
        "provider_uid": "string",
        "name": "string",
        "specialty_text": "string",
        "stated_encounters": "string",
    },
}

# Output table schemas, used to read CSV outputs back. Parquet files store their own schema.
PUBLISHED_SCHEMAS = {
    "raw_patients": """patient_id bigint, patient_uid string, name string, date_of_birth date,
        gender string, zip_code string, city string, state string""",
    "raw_providers": """provider_id bigint, provider_uid string, name string, specialty string,
        department string, encounter_count double""",
    "raw_encounters": """encounter_id bigint, encounter_uid string, patient_id bigint,
        provider_id bigint, encounter_date timestamp_ntz, encounter_type string,
        procedure_code string, diagnosis_code string""",
    "raw_prescriptions": """prescription_id bigint, encounter_id bigint, patient_id bigint,
        medication_name string, dosage string, prescribed_date date""",
    "cleaning_report": "step_no int, step string, detail string, rows_affected bigint",
    "kpi_monthly": """month string, total_encounters bigint, avg_tat double, avg_quality double,
        completion_rate double, telehealth_pct double, unique_patients bigint,
        unique_providers bigint, encounter_growth_pct double, quality_change_pct double""",
    "kpi_provider_scorecard": """provider_id bigint, name string, specialty string,
        department string, total_encounters bigint, avg_quality double, avg_tat double,
        completion_rate double, unique_patients bigint, composite_score double,
        rank_in_specialty int""",
    "kpi_scribe_leaderboard": """scribe_id bigint, name string, experience_months int, shift string,
        notes_completed bigint, active_days bigint, notes_per_day double, avg_quality double,
        avg_edits double, avg_duration_min double, productivity_quintile int,
        performance_tier string""",
    "kpi_daily_trends": """day date, encounter_count bigint, avg_quality double, avg_tat double,
        rolling_7d_quality double, rolling_7d_tat double, anomaly_flag string""",
    "statistical_findings": """test string, key_metric double, p_value double, significant boolean,
        interpretation string""",
    "analysis_results": """number int, statistic double, effect double, p_value double,
        significant boolean, outcome string, interpretation string, flagged_encounters bigint,
        r_squared double""",
    "dim_dates": """date_key int, full_date date, year int, quarter int, month_num int,
        month_name string, week_of_year int, day_of_week int, day_name string, is_weekend boolean,
        is_month_start boolean, is_month_end boolean""",
    "dim_providers": "provider_id bigint, name string, specialty string, department string",
    "dim_patients": """patient_id bigint, name string, gender string, insurance_type string,
        age int, age_group string, city string, state string""",
    "dim_diagnoses": "icd_code string, description string, category string",
    "dim_scribes": """scribe_id bigint, name string, experience_months int, shift string,
        experience_tier string""",
    "fact_encounters": """encounter_id bigint, date_key int, patient_id bigint, provider_id bigint,
        diagnosis_code string, encounter_type string, notes_status string,
        note_turnaround_minutes double, note_quality_score double, sla_met boolean""",
    "fact_scribe_activity": """activity_id bigint, encounter_id bigint, scribe_id bigint,
        date_key int, duration_minutes double, edits_count int, quality_score double""",
}

DOCUMENTATION_TABLES = (
    "encounters",
    "patients",
    "providers",
    "scribes",
    "diagnoses",
    "scribe_activity",
    "quality_audit_log",
)
WAREHOUSE_TABLES = (*DOCUMENTATION_TABLES, "prescriptions")


def get_ddl(table: str) -> str | None:
    """Return the table's schema as a DDL string, or None if no schema is declared."""
    if table not in COLUMNS:
        return PUBLISHED_SCHEMAS.get(table)
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in COLUMNS[table].items()
    )
