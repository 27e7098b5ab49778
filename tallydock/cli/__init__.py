"""Load CSV deliveries of business-unit counts into tables, maintain the tables and report on them.

Each command runs one job, manually or from a scheduler. The exit status is 0 on success, 1 if the
job rejected data or hit a conflict, and 2 if the arguments are invalid.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallydock.cli.commands import COMMANDS
from tallydock.cli.options import Run, add_options
from tallydock.errors import LoadError
from tallydock.filesystem import supports_non_ascii_filenames
from tallydock.scratch import scratch_scope
from tallydock.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="tallydock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, job_name=name)
        add_options(subparser, options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallydock").setLevel(logging.INFO)
    ctx = Run(build_session(args.job_name), args)
    if not supports_non_ascii_filenames(ctx.spark):
        log.warning("local files with non-ASCII names will be missed; set LANG=C.UTF-8")
    try:
        with scratch_scope():
            args.job(ctx)
    except LoadError as error:
        log.error("%s failed: %s", args.job_name, error)
        return 1
    return 0
