"""Test the query plan properties that determine whether the queries scale to large data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from notegauge import catalog
from notegauge.dashboard.cards import compute_for_slices
from notegauge.dashboard.queries import DEFAULT_CHART_SLICE
from notegauge.operators.dimensions import with_specialty
from notegauge.plans.load_job import STANDING_QUERIES
from notegauge.quality import cleaning
from notegauge.sources.tables import TableFolder


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("query", STANDING_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir, plan_of, query):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(catalog.COMMANDS["daily_anomaly_flags"](spark, awkward_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(note_turnaround_minutes,0.0\)", plan
    )
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "encounter_date",
        "note_turnaround_minutes",
        "note_quality_score",
    ]


@pytest.mark.parametrize(
    ("columns", "reduction"),
    [((), "partial_min_by"), (("notes_status",), r"row_number\(\), 1, Partial")],
)
def test_deduplication_reduces_map_side_before_single_shuffle(
    spark, awkward_dir, plan_of, columns, reduction
):
    plan = plan_of(
        cleaning.select_deduplicated_visits(
            TableFolder(spark, awkward_dir)["encounters"], *columns
        )
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert re.search(reduction, plan)


def test_providers_table_is_broadcast_only_when_small(
    spark, shuffling_spark, awkward_dir, plan_of
):
    def build_query(session):
        tables = TableFolder(session, awkward_dir)
        visits_df = with_specialty(tables["encounters"], tables["providers"])
        return visits_df.select("specialty", "encounter_date")

    salted_shuffle_pattern = r"hashpartitioning\(provider_id#\d+L, _salt"
    assert not re.search(salted_shuffle_pattern, plan_of(build_query(spark)))
    salted_plan = plan_of(build_query(shuffling_spark))
    assert len(re.findall(salted_shuffle_pattern, salted_plan)) == 2
    assert (
        "ReadSchema: struct<provider_id:bigint,encounter_date:timestamp_ntz>"
        in salted_plan
    )


@pytest.fixture
def large_data_plans(shuffling_spark, awkward_dir, monkeypatch):
    """Capture the optimised plans of a command's writes and result when no table is broadcastable."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().treeString())

    def recording_write(writer, *args, **options):
        record_plan(writer._df)
        original_write(writer, *args, **options)

    def run_command(name: str) -> list[str]:
        monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
        record_plan(catalog.COMMANDS[name](shuffling_spark, awkward_dir))
        return plans

    return run_command


@pytest.mark.parametrize(
    "name",
    [
        "cleaned_telehealth_trend",
        "dashboard_filter_domains",
        "scribe_output_by_specialty",
        "specialty_month_pivot",
    ],
)
def test_deduplication_runs_only_once(large_data_plans, name):
    dedup_pattern = re.compile(r"Aggregate \[visit_day|Window \[row_number")
    assert len(list(filter(dedup_pattern.search, large_data_plans(name)))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "specialty_calendar_pivot",
        "specialty_telehealth_ttests",
        "telehealth_adoption_trend",
    ],
)
def test_visits_are_aggregated_before_provider_join(large_data_plans, name):
    (plan,) = large_data_plans(name)
    assert re.search(r"Join Inner, \(provider_id.*\n.*Aggregate \[provider_id", plan)
    assert "_salt" not in plan


def test_star_schema_export_joins_visits_to_providers_once(large_data_plans):
    plans = large_data_plans("export_star_schema")
    visit_plans = [plan for plan in plans if "encounter_id" in plan.partition("\n")[0]]
    assert (
        len(re.findall(r"Relation \[provider_id#\d+L,name", "".join(visit_plans))) == 1
    )


def test_slice_query_prunes_month_partitions(spark, awkward_dir, tmp_path, plan_of):
    tables = TableFolder(spark, awkward_dir)
    cleaned_df = cleaning.clean(tables["encounters"], tables["providers"])
    partitioned_df = TableFolder(spark, tmp_path).write(
        "cleaned_encounters", cleaned_df, partition_by="month"
    )
    plan = plan_of(
        compute_for_slices(partitioned_df, tables["providers"], [DEFAULT_CHART_SLICE])
    )
    assert re.search(r"PartitionFilters: .*>= 2024-01.*<= 2024-12", plan)


@pytest.mark.parametrize(
    "name", ["referential_integrity_report", "turnaround_outlier_rates"]
)
def test_query_branches_reuse_one_scan(shuffling_spark, awkward_dir, capsys, name):
    result_df = catalog.COMMANDS[name](shuffling_spark, awkward_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet \[(.*?)\]", final_plan)
    assert (
        sum(bool(re.search("encounter_date|note_turnaround", scan)) for scan in scans)
        == 1
    )
