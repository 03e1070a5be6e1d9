"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from wakeline.cli import inspection, mirroring, source, watching
from wakeline.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline",
        description="Keep mirror tables in step with a database's change feed.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (source, mirroring, watching, inspection):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a check failed, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
