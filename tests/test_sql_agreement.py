"""Test that every job and query with a SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import pytest

from notegauge import catalog, sql_statements
from tests.comparing import assert_matches_sql
from tests.pooling import prefetch_results

STATEMENTS = sql_statements.load()

# Other test modules cover these with brute-force implementations or property checks.
COMMANDS_WITHOUT_SQL = {
    "adhoc_measure_query",
    "apply_delivery",
    "approx_turnaround_quartiles",
    "approx_unique_patients",
    "audit_downgrade_model",
    "cleaning_round_trip",
    "clipped_turnaround_baselines",
    "draw_audit_sample",
    "follow",
    "inject_test_defects",
    "load_warehouse_tables",
    "note_quality_model",
    "provider_adjusted_scribe_quality",
    "publish_csv_handover",
    "run_sql",
    "sla_breach_model",
    "stage_raw_export",
}
COMMAND_NAMES = [
    name
    for name in catalog.COMMANDS
    if name not in {*COMMANDS_WITHOUT_SQL, "run_all_stages"}
]

# Together, these exercise every code path reserved for tables too large to broadcast.
COMMANDS_WITH_LARGE_DATA_PLANS = [
    "assign_scribes_round_robin",
    "audit_data_quality",
    "audit_impact",
    "conform_prescriptions",
    "duplicate_encounter_map",
    "export_star_schema",
    "longest_visit_gaps",
    "provider_scorecard",
    "provider_sla_compliance",
    "quarantine_orphan_rows",
    "scribe_audit_outcomes",
    "scribe_output_by_specialty",
    "turnaround_outliers",
]

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")
CASES = [
    *[
        (name, "spark", data_fixture)
        for data_fixture in DATA_DIR_FIXTURES
        for name in COMMAND_NAMES
    ],
    *[
        (name, "shuffling_spark", "scattered_dir")
        for name in COMMANDS_WITH_LARGE_DATA_PLANS
    ],
]


@pytest.fixture(scope="module")
def comparisons(request):
    fixtures = {
        name: request.getfixturevalue(name) for case in CASES for name in case[1:]
    }

    def compare_with_sql(case):
        name, session, data_dir = case[0], *map(fixtures.get, case[1:])
        assert_matches_sql(
            catalog.COMMANDS[name](session, data_dir), data_dir, STATEMENTS[name]
        )

    yield from prefetch_results(request, "case", compare_with_sql)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result_matches_sql(case, comparisons):
    comparisons[case].result()


def test_only_listed_commands_lack_sql():
    assert catalog.COMMANDS.keys() - STATEMENTS.keys() == COMMANDS_WITHOUT_SQL
