"""The arguments of each command. A command's help text is the docstring of its function."""

import argparse
from collections.abc import Callable
from pathlib import Path

from creditloom.cli import commands
from creditloom.plans.warehouse.load import Mode
from creditloom.registry import QUERIES

_RESULT_HELP = (
    "new folder for the result as Parquet; by default the first rows are printed"
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditloom", description="A consumer-loan data mart on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable, *positional: str) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    for add_commands in (
        _add_source_commands,
        _add_warehouse_commands,
        _add_analysis_commands,
    ):
        add_commands(command)
    return parser


def _add_source_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    restore = command(commands.restore, "dumps", "output")
    restore.add_argument(
        "--one-batch",
        action="store_true",
        help="numbered folders are parts of a single export",
    )
    restore.add_argument(
        "--waves",
        type=int,
        default=1,
        help="commit after each of so many ranges of batches",
    )
    for load in (restore, command(commands.load_dumps, "dumps", "output")):
        load.add_argument(
            "--catalog",
            help="folder whose lookup_code table is published along with the tables",
        )
        _add_layout_argument(load)

    extract = command(commands.extract, "url", "output")
    extract.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC properties, such as user and password",
    )
    _add_layout_argument(extract)

    _add_labels_argument(command(commands.restore_database, "dumps", "output"))
    _add_labels_argument(command(commands.consolidate, "normalized", "output"))
    command(commands.export_dumps, "source", "output")
    command(commands.normalize, "source", "output")
    command(commands.purge, "source", "output")

    stream = command(commands.stream)
    stream.add_argument("job", choices=["dumps", "decisions", *commands.UPDATE_JOBS])
    stream.add_argument("landing")
    stream.add_argument("output")
    stream.add_argument("--source", help="source folder that the updates refer to")
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; by default stop when done',
    )
    stream.add_argument("--files-per-batch", type=int)


def _add_warehouse_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    load = command(commands.load_warehouse, "source", "warehouse")
    load.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.FULL.value
    )
    load.add_argument(
        "--apply-updates",
        action="store_true",
        help="apply each loan's latest update first",
    )
    load.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that the last, failed run published",
    )

    command(commands.merge_updates, "source", "warehouse")

    chain = command(commands.chain, "dumps", "catalog", "output")
    chain.add_argument(
        "--from-start",
        action="store_true",
        help="repeat the stages that a failed run finished",
    )

    deploy = command(commands.deploy, "warehouse", "database")
    deploy.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="about one per gigabyte of the larger fact",
    )

    command(commands.reconcile, "source", "warehouse")
    command(commands.verify, "warehouse")
    command(commands.export, "warehouse", "output")
    command(commands.status, "folder")


def _add_analysis_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    dashboard = command(commands.dashboard, "output")
    dashboard.add_argument(
        "--source", help="source folder; with compact dumps only its catalog is used"
    )
    dashboard.add_argument("--dumps", help="take the loans straight from these dumps")
    _add_layout_argument(dashboard)
    _add_labels_argument(dashboard)

    allocate = command(commands.allocate, "source", "output")
    allocate.add_argument(
        "--limits",
        type=Path,
        help="JSON file with the fields of Limits; by default the growth plan",
    )
    allocate.add_argument(
        "--forecast",
        action="store_true",
        help="use next year's expected losses, not past ones",
    )

    sql = command(commands.sql, "statement")
    sql.add_argument("--warehouse")
    sql.add_argument("--source")
    sql.add_argument("--output", help=_RESULT_HELP)

    query = command(commands.query)
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{run.__doc__}" for name, run in QUERIES.items()
    )
    query.add_argument("name", choices=list(QUERIES), metavar="name")
    query.add_argument("source")
    query.add_argument("--output", help=_RESULT_HELP)

    command(commands.train, "source", "model")
    command(commands.score, "source", "model").add_argument(
        "--output", help=_RESULT_HELP
    )


def _add_layout_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--normalized",
        action="store_true",
        help="the input has the 31 fully normalized tables",
    )


def _add_labels_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--labels",
        help="folder whose lookup_code table names the codes; by default built-in names",
    )
