"""Command-line interface. Each query and job is a subcommand whose arguments are derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.accounts import queries as accounts
from tallyhouse.accounts.history import AmbiguousEmailError
from tallyhouse.functions.times import utc_now
from tallyhouse.learning import queries as learning
from tallyhouse.market import queries as market
from tallyhouse.measures import queries as measures
from tallyhouse.migration import queries as migration
from tallyhouse.migration.replica import OutOfSyncError
from tallyhouse.migration.validation import ValidationFailedError
from tallyhouse.people import queries as people
from tallyhouse.quality import queries as quality
from tallyhouse.rental import queries as rental
from tallyhouse.retail import queries as retail
from tallyhouse.session import build_session
from tallyhouse.sources.files import write_csv, write_json_lines, write_output
from tallyhouse.sources.stored import read_stored_table
from tallyhouse.streaming import jobs as streaming

logger = logging.getLogger(__name__)

_MODULES = (
    rental,
    accounts,
    quality,
    market,
    migration,
    retail,
    people,
    measures,
    learning,
    streaming,
)
_WRITERS = {"parquet": write_output, "csv": write_csv, "json": write_json_lines}


def _time(text: str) -> datetime:
    """Parse an ISO date or timestamp, or 'now' for the current UTC time."""
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def _settings_file(path: str) -> dict[str, str]:
    """Read `name=value` settings from a file, which avoids exposing passwords to other users on the command line."""
    entries = (
        line.partition("=")
        for line in Path(path).read_text().splitlines()
        if not line.startswith("#")
    )
    return {
        name.strip(): value.strip() for name, separator, value in entries if separator
    }


# argparse options for each parameter type. Parameters of other types keep their defaults.
_ARGUMENT_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    Decimal: {"type": Decimal},
    date: {"type": lambda text: _time(text).date()},
    datetime: {"type": _time},
    datetime | None: {"type": _time},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str] | None: {"type": _settings_file, "metavar": "FILE"},
}


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query and job modules, plus `read_stored_table`, keyed by name."""
    public_functions = [
        function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]
    return {
        function.__name__: function
        for function in (*public_functions, read_stored_table)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in `get_commands`."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a report or a job on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_commands().items():
        description = inspect.getdoc(function)
        command = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_parameter(command, parameter)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result there instead of showing its top",
        )
        command.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="of the saved result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 for an invalid argument or input, or if migration validation fails."""
    arguments = vars(build_parser().parse_args(argv))
    function = arguments.pop("function")
    output_dir = arguments.pop("save")
    writer = _WRITERS[arguments.pop("format")]
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    exit_code = 0
    try:
        result = function(
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except ValidationFailedError as failure:
        logger.error("%s", failure)
        result, exit_code = failure.report, 1
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        AmbiguousEmailError,
        OutOfSyncError,
    ) as error:
        logger.error("%s", error)
        return 1

    if output_dir:
        writer(result, output_dir)
    else:
        result.show(truncate=60)
    return exit_code


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _ARGUMENT_TYPES.get(parameter.annotation)
    if options is None:
        return
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        command.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )
