"""Test ad hoc measures against predefined views and hand-calculated results on a small dataset."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from notegauge import sql_statements
from notegauge.operators.joins import lookup
from notegauge.plans.export_job import export_star_schema
from notegauge.sources.tables import TableFolder
from notegauge.star import adhoc, queries
from notegauge.star.adhoc import MEASURES, evaluate_measures
from notegauge.star.schema import Star
from notegauge.star.selection import Between
from tests.building import make_encounter, provider, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows

STATEMENTS = sql_statements.load()


def exported_star(spark, data_dir, output_dir) -> Star:
    export_star_schema(spark, data_dir, output_dir)
    return Star.read(TableFolder(spark, output_dir))


@pytest.fixture(scope="module")
def awkward_star(spark, awkward_dir, tmp_path_factory) -> Star:
    return exported_star(spark, awkward_dir, tmp_path_factory.mktemp("star"))


@pytest.mark.parametrize(
    ("by", "measures", "view", "view_keys", "condition"),
    [
        (
            ["providers.specialty", "dates.month_name"],
            MEASURES[:7],
            "specialty_month_measures",
            "specialty, month_name",
            "grain = 'cell'",
        ),
        (
            ["patients.age_group", "patients.insurance_type"],
            ["chronic_ratio"],
            "chronic_share_by_segment",
            "age_group, insurance_type",
            "true",
        ),
        (
            ["dates.full_date"],
            ["ytd_encounters"],
            "year_to_date_encounters",
            "full_date",
            "ytd_encounters > 0",
        ),
        (
            ["dates.full_date"],
            ["rolling_7d_quality"],
            "rolling_week_quality",
            "full_date",
            "rolling_7d_quality NOTNULL",
        ),
    ],
)
def test_measures_match_predefined_views(
    awkward_star, awkward_dir, by, measures, view, view_keys, condition
):
    result_df = evaluate_measures(awkward_star, measures, by)
    if by == ["dates.full_date"]:
        result_df = result_df.dropna(subset="dates_full_date")
    statement = f"SELECT {view_keys}, {', '.join(measures)} FROM ({STATEMENTS[view]})"
    assert_same_rows(
        result_df.collect(),
        fetch_sql_rows(awkward_dir, f"{statement} WHERE {condition}"),
    )


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    day = datetime(2024, 3, 1)
    return write_tables(
        tmp_path_factory.mktemp("small"),
        providers=[provider(1), provider(2), provider(3, "Neurology")],
        scribes=[
            (1, None, 3, "Morning"),
            (2, None, 30, "Morning"),
            (3, None, 9, "Night"),
        ],
        encounters=[
            make_encounter(1, "2024-01-31", provider=1, quality=0.5),
            make_encounter(2, "2024-02-10", provider=1, quality=0.9),
            make_encounter(3, "2024-02-29", provider=2, quality=0.6),
            make_encounter(
                4, "2024-02-29", provider=3, quality=0.8, encounter_type="Telehealth"
            ),
            make_encounter(5, "2024-04-02", provider=3, quality=1.0),
        ],
        scribe_activity=[
            (1, 1, 2, day),
            (2, 2, 2, day),
            (3, 2, 3, None),
            (4, 3, 99, day),
        ],
    )


@pytest.fixture(scope="module")
def star(spark, small_dir, tmp_path_factory) -> Star:
    return exported_star(spark, small_dir, tmp_path_factory.mktemp("star"))


def test_time_intelligence_measures_override_only_date_filters(star):
    measures = ["total_encounters", "mom_growth", "quality_vs_prior", "ytd_encounters"]
    filters = {"dates.month_name": "February", "providers.specialty": "Cardiology"}
    result_df = evaluate_measures(
        star, [*measures, "rolling_7d_quality"], where=filters
    )
    assert_same_rows(result_df.collect(), [(2, 1.0, 0.25, 3, 0.6)])


def test_date_filter_prunes_month_partitions(star, capsys):
    evaluate_measures(
        star, ["avg_tat"], where={"dates.month_name": "February"}
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 202402.*<= 202402", capsys.readouterr().out
    )


def test_unmatched_date_filter_returns_zero_count_and_null_average(star):
    result_df = evaluate_measures(
        star, ["total_encounters", "avg_tat"], where={"dates.year": 1999}
    )
    assert collect_sorted_rows(result_df) == [(0, None)]


def test_mom_growth_compares_empty_month_with_prior_month(star):
    result_df = evaluate_measures(
        star, ["total_encounters", "mom_growth"], ["dates.month_num"]
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 0.0),
        (2, 3, 2.0),
        (3, 0, -1.0),
        (4, 1, 0.0),
    ]


def test_ranks_ignore_provider_filters_but_apply_other_filters(star):
    rank_measures = ["quality_rank", "is_top_5"]
    specialty_filter = {"providers.specialty": "Cardiology"}
    date_filter = {"dates.full_date": Between(date(2024, 2, 1), date(2024, 2, 29))}
    group_by = ["providers.provider_id"]
    assert collect_sorted_rows(
        evaluate_measures(star, rank_measures, group_by, specialty_filter)
    ) == [(1, 2, 1), (2, 3, 1)]
    assert collect_sorted_rows(
        evaluate_measures(star, rank_measures, group_by, specialty_filter | date_filter)
    ) == [(1, 1, 1), (2, 3, 1)]


def test_providers_without_encounters_rank_last(star):
    april_filter = {"dates.month_name": "April"}
    result_df = evaluate_measures(
        star, ["quality_rank"], ["providers.provider_id"], april_filter
    )
    assert collect_sorted_rows(result_df) == [(1, 2), (2, 2), (3, 1)]
    assert collect_sorted_rows(
        evaluate_measures(star, ["quality_rank"], where=april_filter)
    ) == [(1,)]


def test_mom_growth_compares_partial_last_month_with_full_prior_month(
    spark, folder_of, tmp_path
):
    days = ["2024-01-05", "2024-01-20", "2024-01-25", "2024-02-10"]
    data_dir = folder_of(
        encounters=[make_encounter(n, day) for n, day in enumerate(days)]
    )
    star = exported_star(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        evaluate_measures(star, ["mom_growth"], ["dates.month_num"])
    ) == [(1, 0.0), (2, -2 / 3)]
    date_filter = {"dates.full_date": Between(date(2024, 2, 2), date(2024, 2, 10))}
    assert collect_sorted_rows(
        evaluate_measures(star, ["mom_growth"], where=date_filter)
    ) == [(0.0,)]


def test_year_to_date_avoids_date_self_join(spark, folder_of, tmp_path, monkeypatch):
    encounters = [make_encounter(1, "1900-01-01"), make_encounter(2, "2024-01-15")]
    star = exported_star(spark, folder_of(encounters=encounters), tmp_path)
    lookup_row_counts = []

    def spy_lookup(df, lookup_df, *args):
        lookup_row_counts.append(lookup_df.count())
        return lookup(df, lookup_df, *args)

    monkeypatch.setattr(adhoc, "lookup", spy_lookup)
    result_df = evaluate_measures(star, ["ytd_encounters"], ["dates.full_date"])
    assert collect_sorted_rows(result_df, "ytd_encounters") == [(1,)] * (365 + 1)
    assert lookup_row_counts == [star.dim_dates.count()]


def test_measures_from_csv_export_match_parquet_export(
    spark, small_dir, star, tmp_path
):
    export_star_schema(spark, small_dir, tmp_path, file_format="csv")
    group_by = ["providers.specialty", "dates.year"]
    csv_result_df = queries.adhoc_measure_query(spark, tmp_path, by=group_by)
    assert_same_rows(
        csv_result_df.collect(), evaluate_measures(star, by=group_by).collect()
    )


def test_encounter_is_counted_once_per_scribe_group(star):
    result_df = evaluate_measures(
        star, ["total_encounters", "avg_quality", "notes_per_day"], ["scribes.shift"]
    )
    assert collect_sorted_rows(result_df) == [
        ("Morning", 2, 0.75, 1.5),
        ("Night", 0, None, 1.0),
    ]


def test_scribe_activity_is_filtered_and_grouped_by_encounter_attributes(star):
    filters = {"providers.provider_id": [1, None]}
    result_df = evaluate_measures(
        star, ["notes_per_day"], ["encounters.encounter_type"], filters
    )
    assert collect_sorted_rows(result_df) == [("In-Person", 2.0), (None, 1.0)]


def test_measures_from_raw_tables_match_star_export(spark, small_dir, star):
    group_by = ["providers.specialty", "dates.year", "dates.month_num"]
    raw_result_df = queries.adhoc_measure_query(spark, small_dir)
    assert raw_result_df.columns[3:] == list(MEASURES)
    assert_same_rows(
        raw_result_df.collect(), evaluate_measures(star, by=group_by).collect()
    )


@pytest.mark.parametrize(
    "arguments",
    [{"wanted": ["profit"]}, {"by": ["specialty"]}, {"where": {"providers.salary": 1}}],
)
def test_unknown_measure_or_field_raises(star, arguments):
    with pytest.raises(ValueError, match="Unknown"):
        evaluate_measures(star, **arguments)
