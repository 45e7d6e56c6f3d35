"""CLI that exposes each job, stream and query as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import re
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe import jobs, plans, streaming
from tallyframe.functions.cyclic import CyclicGroup
from tallyframe.operators.count_min import Sketches, SketchSpec
from tallyframe.runtime import start_session
from tallyframe.sources.stored import StoredTable, StoredTotals
from tallyframe.sources.text import Paths
from tallyframe.streaming.inbox import Inbox

# argparse keyword arguments for each parameter type. Unlisted types are parsed as JSON.
OPTION_TYPES = {
    str: {},
    str | None: {},
    Paths: {"nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    Sequence[int]: {"type": int, "nargs": "+"},
    tuple[int, int]: {"type": int, "nargs": 2},
    tuple[int, int, int]: {"type": int, "nargs": 3},
    float: {"type": float},
    Sequence[float]: {"type": float, "nargs": "+"},
    date: {"type": date.fromisoformat},
    Inbox: {},
    SketchSpec: {
        "type": lambda text: SketchSpec.sized(**json.loads(text)),
        "metavar": "JSON",
    },
    Sequence[CyclicGroup]: {
        "type": lambda text: CyclicGroup(**json.loads(text)),
        "nargs": "+",
        "metavar": "JSON",
    },
}
JSON_OPTION_KWARGS = {"type": json.loads, "metavar": "JSON"}
STORED_TYPES = (StoredTable, StoredTotals)


def discover_commands(modules: Sequence[ModuleType] = ()) -> dict[str, Callable]:
    """Map command names to public functions that take ``spark`` or return a stored table.

    Searches ``modules``, which defaults to all job, streaming and query modules.
    """
    modules = modules or [
        importlib.import_module(module_info.name)
        for package in (jobs, streaming, plans)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    commands = {}
    for module in modules:
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                hints = typing.get_type_hints(member)
                if name[0] != "_" and (
                    "spark" in hints or hints["return"] in STORED_TYPES
                ):
                    commands[name.replace("_", "-")] = member
    return commands


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function found by :func:`discover_commands`."""
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which may replace one that tallyframe makes",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        description = re.sub(r":\w+:|`", "", inspect.getdoc(function))
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name != "spark":
            default = parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=default is parameter.empty,
                help=(
                    f"default: {default}"
                    if default and default is not parameter.empty
                    else None
                ),
                **OPTION_TYPES.get(hints[name], JSON_OPTION_KWARGS),
            )
    if hints["return"] in (DataFrame, Sketches, *STORED_TYPES):
        parser.add_argument(
            "--save", help="store the result as Parquet in place of showing it"
        )
    if hints["return"] is StreamingQuery:
        parser.add_argument(
            "--interval", help="keep watching the inbox, such as every '1 minute'"
        )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = (),
) -> None:
    """Run one command, starting a Spark session if none is provided."""
    arguments = vars(build_parser(modules).parse_args(argv))
    function = arguments.pop("function")
    output_path = arguments.pop("save", None)
    spark_conf = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    spark = spark or start_session(f"tallyframe {function.__name__}", spark_conf)
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = spark
    if "inbox" in arguments:
        arguments["inbox"] = Inbox(arguments["inbox"], arguments.pop("interval", None))
    match function(**arguments):
        case StreamingQuery() as query:
            query.awaitTermination()
        case StoredTable() as table:
            _save_or_show(table.read(spark), output_path)
        case Sketches(cells=df) | (DataFrame() as df):
            _save_or_show(df, output_path)


def _save_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
