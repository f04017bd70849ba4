"""Command-line interface: ``python -m creditloom <command> ...``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from creditloom.cli.arguments import build_parser
from creditloom.cli.commands import EXIT_FAILED, UsageError
from creditloom.operators.constraints import ConstraintViolation
from creditloom.runtime.session import build_session
from creditloom.sources.store import ConcurrentCommitError

log = logging.getLogger("creditloom")

# These errors have self-explanatory messages, so they are logged without a stack trace.
_HANDLED_ERRORS = (
    ConcurrentCommitError,
    ConstraintViolation,
    FileNotFoundError,
    UsageError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(args.master), args) or 0
    except Exception as exc:
        log.error(
            "%s failed: %s",
            args.command,
            exc,
            exc_info=not isinstance(exc, _HANDLED_ERRORS),
        )
        return EXIT_FAILED
