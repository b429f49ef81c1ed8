"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from notegauge import catalog, cli
from notegauge.dashboard.slices import Slice
from notegauge.sources.tables import TableFolder
from notegauge.star.selection import Between
from tests.building import make_encounter, provider


def parse_cli_args(*args):
    return cli.build_parser().parse_args(map(str, args))


def test_options_are_parsed_by_parameter_type():
    assert parse_cli_args("dim_patients", "in", "--as-of", "2030-01-02").as_of == date(
        2030, 1, 2
    )
    assert parse_cli_args("draw_audit_sample", "in", "--seed", 7).seed == 7
    slices = parse_cli_args(
        "dashboard_kpi_cards", "in", "--chosen", "Neurology", ",,2024-01-01"
    ).chosen
    assert slices == [Slice("Neurology"), Slice(start=date(2024, 1, 1))]
    filters = '{"dates.year": {"low": 2023, "high": 2024}, "scribes.shift": ["Night"]}'
    where = parse_cli_args("adhoc_measure_query", "in", "--where", filters).where
    assert where == {"dates.year": Between(2023, 2024), "scribes.shift": ["Night"]}


def test_command_saves_and_prints_result_and_cleans_up_checkpoints(
    spark, folder_of, tmp_path, capsys
):
    encounters = [
        make_encounter(1, "2024-01-31 23:59"),
        make_encounter(2, "2024-02-01 00:00"),
    ]
    data_dir = folder_of(encounters=encounters, providers=[provider(1)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/step-*"))

    slice_args = ("--chosen", "Cardiology,In-Person,2024-01-01,2024-01-31", "Neurology")
    output_args = ("--order-by", "slice_no:desc", "--save", tmp_path)
    cli.run(
        spark,
        parse_cli_args("dashboard_kpi_cards", data_dir, *slice_args, *output_args),
    )
    saved_df = TableFolder(spark, tmp_path)["dashboard_kpi_cards"]
    assert saved_df.collect() == [
        (2, 0, None, None, 0.0, 0.0, 0),
        (1, 1, 0.9, 30.0, 100.0, 0.0, 1),
    ]
    assert "unique_patients" in capsys.readouterr().out
    assert set(checkpoint_dir.glob("*/step-*")) == existing_checkpoints


def test_readme_lists_every_command():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.COMMANDS if f"`{name}`" not in readme] == []
