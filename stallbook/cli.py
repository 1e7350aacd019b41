"""Command-line interface: ``python -m stallbook <query> --input <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, get_args

from stallbook import queries
from stallbook.dashboard.slicers import Slicers
from stallbook.schemas import CORE_TABLES
from stallbook.session import build_session
from stallbook.sources.raw_csv import CsvFiles
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.arrivals import DEFAULT_PACE, Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query or job, and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)

    spark = build_session(args.master)
    query_kwargs = _get_query_kwargs(args)
    source = CsvFiles(args.input, dict(args.pattern)) if args.pattern else args.input
    result_df = args.query(spark, source, **query_kwargs)
    if args.output and "output" not in query_kwargs:
        result_df = (
            Warehouse.open(spark, args.output)
            .report("queries")
            .replace(args.name, result_df)
        )
    result_df.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stallbook", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name in queries.__all__:
        query = getattr(queries, name)
        description = inspect.getdoc(query).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query, pattern=None)
        _add_arguments(subparser, query)
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, query: Callable) -> None:
    add_arg = subparser.add_argument
    add_arg("--input", required=True, help="folder with the tables or the raw delivery")
    add_arg("--output", help="warehouse folder to write to")
    add_arg("--master", help="Spark master, if not set by spark-submit")
    add_arg(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    for name, parameter in inspect.signature(query).parameters.items():
        if CsvFiles in get_args(parameter.annotation):
            help_text = "the names of a table's CSV files; give it once for each table"
            add_arg(
                "--pattern",
                action="append",
                type=_parse_table_pattern,
                metavar="TABLE=GLOB",
                help=help_text,
            )
        elif name == "slicers":
            add_arg(
                "--months", nargs="+", default=(), help="purchase months as yyyy-MM"
            )
            add_arg("--states", nargs="+", default=(), help="customer states")
            add_arg(
                "--categories", nargs="+", default=(), help="English category names"
            )
        elif name == "pace":
            add_arg("--files-per-batch", type=int, default=DEFAULT_PACE.files_per_batch)
            add_arg(
                "--every",
                help="keep running and look for files this often, e.g. '1 minute'",
            )
        elif name == "strict":
            add_arg(
                "--strict",
                action="store_true",
                help="fail on a bad record or a missing table",
            )
        elif name == "run_id":
            add_arg(
                "--run-id",
                help="skip the steps that a stopped run with this id has finished",
            )
        elif parameter.annotation is int:
            flag = "--" + name.replace("_", "-")
            add_arg(
                flag, type=int, default=parameter.default, help="default: %(default)s"
            )


def _parse_table_pattern(text: str) -> tuple[str, str]:
    table, _, glob = text.partition("=")
    if table not in CORE_TABLES or not glob:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=GLOB for one of {', '.join(CORE_TABLES)}"
        )
    return table, glob


def _get_query_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for the selected query from the parsed CLI arguments."""
    query_params = inspect.signature(args.query).parameters
    query_kwargs = {
        name: value for name, value in vars(args).items() if name in query_params
    }
    if "slicers" in query_params:
        query_kwargs["slicers"] = Slicers(args.months, args.states, args.categories)
    if "pace" in query_params:
        query_kwargs["pace"] = Pace(args.files_per_batch, args.every)
    return query_kwargs
