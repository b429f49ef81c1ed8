"""Command-line interface: one subcommand per job or query, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import SparkSession

from notegauge import catalog
from notegauge.dashboard.slices import ALL, Slice
from notegauge.session import build_session
from notegauge.sources.scratch import intermediates_discarded
from notegauge.sources.tables import FORMATS, TableFolder
from notegauge.star.selection import Between

Commands = Mapping[str, catalog.Command]


def parse_slice(text: str) -> Slice:
    """Parse 'specialty,type,start,end' into a Slice. Any part may be empty or omitted."""
    specialty, encounter_type, start, end = [*text.split(","), "", "", ""][:4]
    date_range = (date.fromisoformat(day) if day else None for day in (start, end))
    return Slice(specialty or ALL, encounter_type or ALL, *date_range)


def parse_filters(text: str) -> dict[str, Any]:
    """Parse a JSON object of filter values by field; {"low": ..., "high": ...} is a range."""
    return {
        field: Between(**value) if isinstance(value, dict) else value
        for field, value in json.loads(text).items()
    }


def parse_order(text: str) -> tuple[str, bool]:
    """Parse 'column' or 'column:desc' into a (column name, ascending) tuple."""
    name = text.removesuffix(":desc")
    return name, name == text


_SLICE_OPTION = {"type": parse_slice, "metavar": "SPECIALTY,TYPE,START,END"}

# argparse options for each supported type annotation.
_OPTIONS: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Slice: _SLICE_OPTION,
    Sequence[Slice]: {**_SLICE_OPTION, "nargs": "+"},
    Sequence[str]: {"nargs": "*"},
    Mapping[str, Any] | None: {"type": parse_filters, "metavar": "JSON"},
}


def build_parser(commands: Commands = catalog.COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="notegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in commands.items():
        description = inspect.getdoc(command).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=command)
        for parameter, options in _get_cli_parameters(command).items():
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **options)
        subparser.add_argument(
            "--order-by", type=parse_order, nargs="+", metavar="COLUMN[:desc]"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result into this folder"
        )
        subparser.add_argument("--save-format", choices=FORMATS, default="parquet")
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, save and print its result, and clean up its intermediate tables."""
    command = args.function
    kwargs = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(command)
    }
    with intermediates_discarded(spark):
        result = command(spark, **kwargs)
        if args.order_by:
            sort_columns, ascending = zip(*args.order_by)
            result = result.orderBy(*sort_columns, ascending=list(ascending))
        if args.save:
            folder = TableFolder(spark, args.save, args.save_format)
            result = folder.write(args.command, result)
        if args.show:
            result.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, commands: Commands = catalog.COMMANDS
) -> None:
    """Entry point of ``python -m notegauge``."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("notegauge").setLevel(logging.INFO)
    with build_session(args.local) as spark:
        try:
            run(spark, args)
        except (FileNotFoundError, ValueError) as exc:
            raise SystemExit(f"notegauge: {exc}") from exc


def _get_cli_parameters(
    command: catalog.Command,
) -> dict[inspect.Parameter, dict[str, Any]]:
    """Map each parameter with a CLI-supported type to its argparse options."""
    hints = get_type_hints(command)
    parameters = inspect.signature(command).parameters.values()
    return {p: _OPTIONS[hints[p.name]] for p in parameters if hints[p.name] in _OPTIONS}
