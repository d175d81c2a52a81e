"""Command-line interface, generated from the function signatures in ``tapewise.commands``."""

import inspect
import logging
from argparse import Action, ArgumentParser
from collections.abc import Callable, Sequence

from tapewise.commands import COMMANDS
from tapewise.plans.catalog import QUERIES
from tapewise.session import build_session

MAX_LISTED_CHOICES = 10


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tapewise", description="Price signals and threshold trading on Spark."
    )
    add_commands(parser, COMMANDS).add_parser(
        "list", help="List the ready-made queries."
    )
    args = vars(parser.parse_args(argv))
    if "command" in args:
        run_command(**args)
    else:
        for query_name, query in QUERIES.items():
            print(f"{query_name}: {inspect.getdoc(query)}")


def run_command(command_name: str, command: Callable, **kwargs: object) -> None:
    logging.basicConfig()
    logging.getLogger("tapewise").setLevel(logging.INFO)
    command(build_session(f"tapewise {command_name}"), **kwargs)


def add_commands(parser: ArgumentParser, commands: Sequence[Callable]) -> Action:
    """Register each function as a subcommand. Parameters after the SparkSession become CLI arguments."""
    subparsers = parser.add_subparsers(
        dest="command_name", required=True, metavar="COMMAND"
    )
    for command in commands:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_parameter_argument(subparser, parameter)
    return subparsers


def _add_parameter_argument(
    parser: ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument. Keyword-only parameters become options, and ``Annotated`` metadata sets the choices."""
    kwargs = {
        "choices": choices
        for choices in getattr(parameter.annotation, "__metadata__", ())
    }
    if len(kwargs.get("choices", ())) > MAX_LISTED_CHOICES:
        kwargs["metavar"] = parameter.name
    if parameter.annotation is bool:
        kwargs["action"] = "store_true"
    elif parameter.annotation is int:
        kwargs["type"] = int
    elif parameter.annotation == Sequence[str]:
        kwargs["nargs"] = "+"
    if parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", default=parameter.default, **kwargs
        )
    else:
        parser.add_argument(parameter.name, **kwargs)
