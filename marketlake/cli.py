"""Run a job against a data lake, or a named query against a directory of raw tables."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from marketlake import commands
from marketlake.named_queries import named_queries, get_public_functions
from marketlake.plans.universe import NoRecordsError
from marketlake.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse ``argv``, call the handler registered by ``add_commands`` and return the exit code."""
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    output = options.pop("output", None)
    limit = options.pop("show", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        result_df = handler(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except (ValueError, FileNotFoundError, NoRecordsError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if output:
        result_df.write.parquet(output)
    elif result_df is not None:
        result_df.show(limit, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a ``query`` subcommand per named query."""
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    subparsers = add_commands(parser, get_public_functions(commands), separator="-")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of raw tables."
    )
    add_commands(query_parser, named_queries())
    return parser


def add_commands(
    parser: argparse.ArgumentParser,
    handlers: Mapping[str, Callable],
    separator: str = "_",
) -> argparse.Action:
    """Register a subcommand per handler. Each must take a SparkSession as its first parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, handler in handlers.items():
        subparser = subparsers.add_parser(
            name.replace("_", separator), help=inspect.getdoc(handler)
        )
        _add_function_arguments(subparser, handler)
    return subparsers


def _add_function_arguments(parser: argparse.ArgumentParser, handler: Callable) -> None:
    """Add CLI arguments from the handler's signature. Keyword-only parameters become options."""
    parser.description = inspect.getdoc(handler)
    parser.set_defaults(run=handler)
    signature = inspect.signature(handler)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        type_kwargs = _get_type_kwargs(parameter.annotation)
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, **type_kwargs, **_get_default_kwargs(parameter.default)
            )
        else:
            parser.add_argument(parameter.name, **type_kwargs)
    if signature.return_annotation is not None:
        parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="else print so many (default: 20)"
        )


def _get_default_kwargs(default: object) -> dict[str, object]:
    label = " ".join(default) if isinstance(default, tuple) else default
    return {
        "default": default,
        "help": None if label in (None, "") else f"default: {label}",
    }


def _get_type_kwargs(annotation: object) -> dict[str, object]:
    if annotation in (bool, bool | None):
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    arg_type, *_ = typing.get_args(annotation) or [annotation]
    return {"type": date.fromisoformat if arg_type is date else arg_type}
