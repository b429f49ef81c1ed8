"""Tests for job outputs and for job behavior on reruns, interruptions and missing input."""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import date, timedelta
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from notegauge import catalog, sql_statements
from notegauge.dashboard.queries import DEFAULT_CHART_SLICE
from notegauge.kpis import queries as kpis
from notegauge.plans import full_run
from notegauge.plans.conform_job import conform_source_export
from notegauge.plans.dashboard_job import publish_dashboard_tabs
from notegauge.plans.export_job import export_star_schema
from notegauge.plans.handover_job import OUTPUT_TABLES, publish_csv_handover
from notegauge.plans.intake_job import load_source_export
from notegauge.plans.kpi_job import KpiResults
from notegauge.plans.load_job import STANDING_QUERIES, load_warehouse_tables, run_sql
from notegauge.quality import cleaning
from notegauge.sources import files, schemas
from notegauge.sources.schemas import DOCUMENTATION_TABLES
from notegauge.sources.tables import FORMATS, TableFolder
from notegauge.star.schema import Star
from tests.building import make_encounter, provider, write_file
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

STATEMENTS = sql_statements.load()


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("published")
    sizes_df = full_run.run_all_stages(spark, awkward_dir, output_dir)
    assert_matches_sql(sizes_df, awkward_dir, STATEMENTS["run_all_stages"])
    return output_dir


EXPECTED_OUTPUT_SQL = {
    "conformed/patients": "FROM {conform_patients}",
    "conformed/providers": "FROM {conform_providers}",
    "conformed/prescriptions": "FROM {conform_prescriptions}",
    "conformed/encounters": """SELECT * EXCLUDE (text_source)
        FROM {conform_encounters} JOIN {code_encounter_diagnoses} USING (encounter_uid)""",
    "cleaning/data_quality_audit": "FROM {audit_data_quality}",
    "cleaning/cleaning_report": "FROM {cleaning_report}",
    "cleaning/integrity_report": "FROM {referential_integrity_report}",
    "kpis/kpi_monthly": "FROM {publish_kpi_tables}",
    "kpis/kpi_provider_scorecard": "FROM {cleaned_scorecard}",
    "kpis/kpi_scribe_leaderboard": "FROM {active_scribe_tiers}",
    "kpis/kpi_daily_trends": "FROM {daily_trends}",
    "statistics/statistical_findings": "FROM {statistical_findings}",
    "report/findings": "FROM {report_findings_sheet}",
    "report/executive_summary": "FROM {publish_report_sheets}",
    "report/executive_cards": """SELECT total_encounters, avg_quality, avg_tat,
        completion_rate / 100 AS completion_rate, telehealth_pct / 100 AS telehealth_rate,
        unique_patients FROM {overall_kpis}""",
    "report/provider_performance": "FROM {provider_sheet_bands}",
    "report/scribe_productivity": """SELECT * EXCLUDE (active_days, productivity_quintile),
        CASE performance_tier WHEN 'Top Performer' THEN 'good' WHEN 'Needs Training' THEN 'bad' END
        AS tier_band FROM {active_scribe_tiers}""",
    "report/top_diagnoses": """SELECT * EXCLUDE (category_count, is_top_10)
        FROM {diagnosis_distribution} WHERE is_top_10""",
    "report/diagnosis_categories": """SELECT DISTINCT category, category_count AS encounter_count
        FROM {diagnosis_distribution}""",
    "report/recent_days": """SELECT day, encounter_count, avg_quality, rolling_7d_quality, avg_tat,
        rolling_7d_tat, anomaly_flag, if(anomaly_flag = 'Normal', NULL, 'bad') AS anomaly_band
        FROM {daily_trends} ORDER BY day DESC LIMIT 60""",
    "star/dim_dates": "FROM {dim_dates}",
    "star/dim_patients": "FROM {dim_patients}",
    "star/dim_scribes": "FROM {dim_scribes}",
    "star/dim_providers": "SELECT * EXCLUDE (hire_date) FROM providers",
    "star/dim_diagnoses": "SELECT * EXCLUDE (diagnosis_id) FROM diagnoses",
    "star/fact_encounters": "SELECT *, date_key // 100 AS month_key FROM {export_star_schema}",
    "star/fact_scribe_activity": """SELECT *, date_key // 100 AS month_key
        FROM {fact_scribe_activity}""",
    **{
        f"warehouse/{query.__name__}": f"FROM {{{query.__name__}}}"
        for query in STANDING_QUERIES
    },
}


@pytest.mark.parametrize("table", EXPECTED_OUTPUT_SQL)
def test_full_run_output_matches_reference_sql(spark, published, awkward_dir, table):
    statement = EXPECTED_OUTPUT_SQL[table].format_map(
        {name: f"({sql})" for name, sql in STATEMENTS.items()}
    )
    assert_matches_sql(
        spark.read.parquet(f"{published}/{table}.parquet"), awkward_dir, statement
    )


def test_rejected_encounters_are_written_with_validation_errors(
    spark, published, awkward_dir
):
    rejected_df = TableFolder(spark, published / "conformed")["rejected_encounters"]
    errors_df = rejected_df.select("encounter_uid", F.explode("faults.column_name"))
    statement = """SELECT encounter_uid, 'patient_uid'
        FROM source_encounters ANTI JOIN source_patients USING (patient_uid)
        UNION SELECT encounter_uid, 'provider_uid'
        FROM source_encounters ANTI JOIN source_providers USING (provider_uid)"""
    assert_same_rows(errors_df.collect(), fetch_sql_rows(awkward_dir, statement))


def test_warehouse_supports_ad_hoc_sql(spark, published, awkward_dir):
    statement = """SELECT specialty, count(*) FROM encounters JOIN providers USING (provider_id)
        GROUP BY specialty"""
    result_df = run_sql(spark.newSession(), published / "warehouse", statement)
    assert_same_rows(result_df.collect(), fetch_sql_rows(awkward_dir, statement))


def test_specialty_sheet_has_last_six_months_and_all_time_total(
    spark, published, awkward_dir
):
    pivot_rows = fetch_sql_rows(awkward_dir, STATEMENTS["specialty_month_pivot"])
    months = sorted({month for _, month, _, _ in pivot_rows})[-6:]
    sheet_df = TableFolder(spark, published / "report")["specialty_volume"]
    assert sheet_df.columns == ["specialty", *months, "total"]
    cells = [
        (row.specialty, m, row[m], row.total)
        for row in sheet_df.collect()
        for m in months
    ]
    assert_same_rows(cells, [cell for cell in pivot_rows if cell[1] in months])


CLEANED_DIR_COMMANDS = [
    name
    for name, command in catalog.COMMANDS.items()
    if "cleaned_dir" in signature(command).parameters
    and command.__module__.endswith(".queries")
]


@pytest.mark.parametrize("name", CLEANED_DIR_COMMANDS)
def test_commands_skip_cleaning_when_given_cleaned_dir(
    spark, published, awkward_dir, monkeypatch, name
):
    monkeypatch.delattr(cleaning, "drop_repeats")
    result_df = catalog.COMMANDS[name](
        spark, awkward_dir, cleaned_dir=published / "cleaning"
    )
    assert_matches_sql(result_df, awkward_dir, STATEMENTS[name])


def test_kpi_job_exposes_unpublished_results(spark, published, awkward_dir):
    results = KpiResults(spark, awkward_dir, published / "cleaning")
    compliance_df = results.sla_compliance()
    assert_matches_sql(
        compliance_df, awkward_dir, STATEMENTS["sla_compliance_default_target"]
    )
    volumes_df = (
        results.specialty_pivot().where("encounters > 0").drop("specialty_total")
    )
    assert collect_sorted_rows(
        results.telehealth_trend(), "specialty", "month", "total"
    ) == collect_sorted_rows(volumes_df)


def test_resumed_run_matches_uninterrupted_run(spark, published, awkward_dir):
    progress_file = published / full_run.PROGRESS_FILE
    progress = json.loads(progress_file.read_text())
    del progress["seconds"]["star"]
    files.write_text(spark, progress_file, json.dumps(progress))
    TableFolder(spark, published / "star").write("dim_scribes", spark.range(0))
    cleaned_files = set((published / "cleaning").rglob("*"))

    sizes_df = full_run.run_all_stages(spark, awkward_dir, published)
    assert_matches_sql(sizes_df, awkward_dir, STATEMENTS["run_all_stages"])
    assert set((published / "cleaning").rglob("*")) == cleaned_files


def test_run_resumes_only_if_incomplete_and_input_is_unchanged(
    spark, folder_of, tmp_path, monkeypatch
):
    data_dir, started_stages = folder_of(), []

    def run_pipeline(interrupt_at=None):
        def stub_job(_session, _data_dir, output_dir):
            started_stages.append(Path(output_dir).name)
            if started_stages[-1] == interrupt_at:
                raise KeyboardInterrupt

        started_stages.clear()
        monkeypatch.setattr(full_run, "_jobs", lambda _: dict.fromkeys("abc", stub_job))
        monkeypatch.setattr(full_run, "_published_sizes", lambda *_: None)
        with suppress(KeyboardInterrupt):
            full_run.run_all_stages(spark, data_dir, tmp_path)
        return "".join(started_stages)

    assert run_pipeline(interrupt_at="b") == "ab"
    assert run_pipeline() == "bc"
    assert run_pipeline(interrupt_at="c") == "abc"
    write_file(Path(data_dir, "encounters.parquet"), "encounters", [make_encounter(1)])
    assert run_pipeline(interrupt_at="c") == "abc"
    (tmp_path / full_run.PROGRESS_FILE).write_text('{"inputs": {')
    assert run_pipeline() == "abc"


def test_csv_load_is_idempotent_and_matches_source_tables(
    spark, awkward_dir, tmp_path, caplog
):
    source_tables = TableFolder(spark, awkward_dir)
    csv_tables = TableFolder(spark, tmp_path / "in", "csv")
    for name in DOCUMENTATION_TABLES:
        csv_tables.write(name, source_tables[name])
    for _ in range(2):
        report_df = load_warehouse_tables(
            spark, csv_tables.path, tmp_path / "out", queries=()
        )

    expected_report = [("prescriptions", "skipped", 0, 0, 0)]
    for name in DOCUMENTATION_TABLES:
        rows = collect_sorted_rows(source_tables[name].replace("", None))
        assert collect_sorted_rows(TableFolder(spark, tmp_path / "out")[name]) == rows
        null_count = sum(row.count(None) for row in rows)
        expected_report.append(
            (name, "loaded", len(rows), len({row[0] for row in rows}), null_count)
        )
    assert_same_rows(report_df.collect(), expected_report)
    assert "No file for table prescriptions" in caplog.text


def test_reload_truncates_table_when_source_file_is_missing(spark, tmp_path):
    write_file(tmp_path / "first" / "providers.parquet", "providers", [provider(1)])
    for batch, expected_count in [("first", 1), ("second", 0)]:
        write_file(
            tmp_path / batch / "encounters.parquet", "encounters", [make_encounter(1)]
        )
        scorecard_query = kpis.provider_scorecard
        load_warehouse_tables(
            spark, tmp_path / batch, tmp_path / "out", [scorecard_query]
        )
        assert (
            TableFolder(spark, tmp_path / "out")[scorecard_query.__name__].count()
            == expected_count
        )
    for table in ("providers", "prescriptions"):
        stored_df = spark.read.parquet(f"{tmp_path}/out/{table}.parquet")
        assert stored_df.isEmpty() and dict(stored_df.dtypes) == schemas.COLUMNS[table]
    count_df = run_sql(
        spark.newSession(), tmp_path / "out", "SELECT count(*) FROM prescriptions"
    )
    assert collect_sorted_rows(count_df) == [(0,)]


def test_failed_query_is_reported_drops_stale_output_and_does_not_block_others(
    spark, tmp_path
):
    def provider_scorecard(session, data_dir):
        return TableFolder(session, data_dir)["former_providers"]

    write_file(
        tmp_path / "in" / "encounters.parquet", "encounters", [make_encounter(1)]
    )
    for scorecard_query in (kpis.provider_scorecard, provider_scorecard):
        selected_queries = [scorecard_query, kpis.monthly_executive_kpis]
        load_warehouse_tables(
            spark, tmp_path / "in", tmp_path / "out", selected_queries
        )
    warehouse = TableFolder(spark, tmp_path / "out")
    report_df = warehouse["query_report"]
    assert collect_sorted_rows(
        report_df.withColumn("error", F.col("error").contains("providers"))
    ) == [
        ("monthly_executive_kpis", "done", 1, None),
        ("provider_scorecard", "failed", None, True),
    ]
    assert "provider_scorecard" not in warehouse.names()


def test_export_overwrites_existing_tables_in_any_format(spark, folder_of, tmp_path):
    for run_number, file_format in enumerate(
        ["parquet", "csv", "csv", "parquet"], start=1
    ):
        data_dir = folder_of(
            encounters=[make_encounter(run_number, f"2024-01-0{run_number}")]
        )
        export_star_schema(spark, data_dir, tmp_path, file_format=file_format)
        for exported in (
            TableFolder(spark, tmp_path, preferred_format)
            for preferred_format in FORMATS
        ):
            assert exported.names() == sorted(Star._fields)
            assert all(
                exported.find(name).endswith(file_format) for name in Star._fields
            )
            assert collect_sorted_rows(exported["fact_encounters"], "encounter_id") == [
                (run_number,)
            ]
            assert collect_sorted_rows(exported["dim_dates"], "date_key") == [
                (20240100 + run_number,)
            ]


def read_published_parquet(spark, output_dir: Path, name: str):
    pattern = (
        f"conformed/{name.removeprefix('raw_')}"
        if name.startswith("raw_")
        else f"*/{name}"
    )
    (path,) = output_dir.glob(f"{pattern}.parquet")
    return spark.read.parquet(str(path))


def test_published_tables_match_declared_schemas(spark, published):
    for name, schema_ddl in schemas.PUBLISHED_SCHEMAS.items():
        stored_df = read_published_parquet(spark, published, name).drop("month_key")
        assert stored_df.dtypes == [
            tuple(column.split()) for column in schema_ddl.split(",")
        ]


def get_magnitude(value) -> float:
    if isinstance(value, date):
        return abs((value - type(value)(1970, 1, 1)) / timedelta(days=1))
    return len(value) if isinstance(value, str) else abs(value)


def test_csv_handover_rows_and_control_totals_match_parquet(
    spark, published, awkward_dir, tmp_path
):
    TableFolder(spark, tmp_path).write("kpi_monthly", spark.range(3))
    control_totals_df = publish_csv_handover(spark, awkward_dir, tmp_path)
    expected = []
    for name in OUTPUT_TABLES:
        csv_df = TableFolder(spark, tmp_path)[name]
        parquet_df = (
            read_published_parquet(spark, published, name)
            .select(csv_df.columns)
            .replace("", None)
        )
        rows = parquet_df.collect()
        assert_same_rows(csv_df.collect(), rows)
        for column in parquet_df.drop("detail", "interpretation").columns:
            magnitudes = [
                get_magnitude(row[column]) for row in rows if row[column] is not None
            ]
            expected.append(
                (
                    name,
                    column,
                    len(rows),
                    len(rows) - len(magnitudes),
                    float(sum(magnitudes)),
                )
            )
    assert_same_rows(control_totals_df.collect(), expected)


def test_dashboard_slice_filters_only_distribution_series(
    spark, published, awkward_dir, tmp_path
):
    upstream_dirs = (published / job for job in ("cleaning", "kpis", "statistics"))
    points_df = publish_dashboard_tabs(
        spark, awkward_dir, tmp_path, DEFAULT_CHART_SLICE, *upstream_dirs
    )
    statement = f"""FROM ({STATEMENTS["publish_dashboard_tabs"]})
        WHERE series NOT IN ('encounter_type', 'diagnosis_category')
        UNION ALL SELECT *, NULL FROM ({STATEMENTS["dashboard_slice_distributions"]})"""
    assert_matches_sql(points_df, awkward_dir, statement)
    tabs = TableFolder(spark, tmp_path)
    query_by_table = {
        "filter_choices": "dashboard_filter_domains",
        "specialty_summary": "specialty_summary",
        "experience_line": "experience_trend_line",
        "findings": "statistical_findings",
    }
    for table, query in query_by_table.items():
        assert_matches_sql(tabs[table], awkward_dir, STATEMENTS[query])
    anomaly_days = fetch_sql_rows(awkward_dir, STATEMENTS["recent_anomaly_days"])
    assert collect_sorted_rows(tabs["trend_anomalies"]) == [(len(anomaly_days),)]
    assert (
        tabs["experience_points"].count()
        == tabs["experience_line"].first().scribe_count
    )


def test_source_export_load_retains_orphaned_prescriptions(
    spark, folder_of, empty_dir, tmp_path
):
    export_dir = folder_of(
        source_patients=[("ann",)],
        source_providers=[("doc", "Bo", "heart")],
        source_encounters=[
            ("early", "2024-03-01T08:00:00Z", "ann", "doc", "virtual"),
            ("late", "2024-03-01T15:00:00Z", "ann", "doc", "wellness", "asthma check"),
            ("undated", "soon", "ann", "doc", "phone"),
        ],
        source_medications=[
            (1, "early", "ann"),
            (2, "early", "ann"),
            (3, "late", "ann"),
        ],
        diagnoses=[(1, "J45", "Asthma", "Chronic")],
    )
    assert collect_sorted_rows(load_source_export(spark, export_dir, tmp_path)) == [
        ("2024-03", "Cardiology", 2, 1, 0, 1, 1, 3, 2),
        (None, "Cardiology", 1, 1, 1, 0, 1, 0, 0),
    ]
    warehouse, reports = (
        TableFolder(spark, tmp_path / stage) for stage in ("warehouse", "cleaning")
    )
    assert collect_sorted_rows(reports["integrity_report"]) == [
        ("prescriptions", "encounter_id", 2)
    ]
    audited_tables = {
        name
        for (name,) in collect_sorted_rows(reports["data_quality_audit"], "table_name")
    }
    assert audited_tables == set(warehouse.names()) == set(schemas.WAREHOUSE_TABLES)
    assert load_source_export(spark, empty_dir, tmp_path).isEmpty()
    assert all(warehouse[name].isEmpty() for name in schemas.WAREHOUSE_TABLES)


@pytest.mark.parametrize("job", [conform_source_export, load_warehouse_tables])
def test_job_raises_if_output_would_overwrite_input(spark, empty_dir, job):
    with pytest.raises(ValueError, match="overwrite the input"):
        job(spark, empty_dir, f"file://{empty_dir}/")
