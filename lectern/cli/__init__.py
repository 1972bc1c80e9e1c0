"""Command-line interface: ``python -m lectern <command> ...``.

Every public function in the command modules is registered as a subcommand. Its first parameter is the SparkSession;
parameters without a default become positional arguments, and the rest become options.
"""

import argparse
import inspect
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from lectern.cli import corpus, enrollment, grades, queries, streams
from lectern.cli.inputs import get_public_functions
from lectern.session import build_session


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    command(spark or build_session(f"lectern {command.__name__}"), **arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lectern",
        description="An input that ends in .parquet is read as a table, any other as text files.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in get_public_functions(
        corpus, enrollment, grades, queries, streams
    ).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    type_args = get_args(parameter.annotation)
    if param_type is bool:
        options = {"action": "store_true"}
    elif get_origin(param_type) is Literal:
        options = {"choices": type_args}
    elif get_origin(param_type) is list:
        options = {"nargs": "+"}
    else:
        param_type = type_args[0] if type_args else param_type
        options = {
            "type": datetime.fromisoformat if param_type is datetime else param_type
        }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )
