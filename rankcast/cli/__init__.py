"""Command-line interface with one subcommand per batch or streaming job."""

import argparse
import logging
from collections.abc import Sequence

import rankcast
from rankcast.cli import batch, streams
from rankcast.session import start_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, using each handler's name and docstring as its subcommand name and help text."""
    parser = argparse.ArgumentParser(prog="rankcast", description=rankcast.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, option_groups in (batch.COMMANDS | streams.COMMANDS).items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(rankcast.__name__).setLevel(logging.INFO)
    args.run(start_session(f"rankcast {args.command}"), args)
