"""Command-line interface with one subcommand per job. Job reports are printed as JSON."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from ledgerwood.cli.commands import COMMANDS
from ledgerwood.cli.options import OPTIONS
from ledgerwood.errors import LedgerwoodError
from ledgerwood.session import build_session

_INPUT_ERRORS = (
    LedgerwoodError,
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    ValueError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Parameters without a default become required options."""
    parser = argparse.ArgumentParser(prog="ledgerwood", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__,
            description=function.__doc__,
        )
        subparser.set_defaults(function=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerwood").setLevel(logging.INFO)
    try:
        report = function(build_session(f"ledgerwood {function.__name__}"), **options)
    except _INPUT_ERRORS as error:
        print(f"ledgerwood: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report))
    return 0
