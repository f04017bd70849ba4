"""CLI command handlers. A handler may return an exit code; otherwise it succeeds unless it raises."""

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.constraints import enforce_constraints
from creditloom.plans.allocation.cube import (
    aggregate_cells,
    build_cube,
    with_forecast_losses,
)
from creditloom.plans.allocation.growth import growth_limits
from creditloom.plans.allocation.optimum import (
    Scenario,
    build_allocation,
    publish_allocation,
    solve,
)
from creditloom.plans.allocation.rules import Limits, check_segments
from creditloom.plans.dashboard.document import write_document
from creditloom.plans.dashboard.views import VIEWS, register_view
from creditloom.plans.history.monthly import compute_chargeoff_probabilities
from creditloom.plans.history.versions import UpdatedBook
from creditloom.plans.ingest import (
    database_restore,
    dump_export,
    layouts,
    lenient,
    ordered,
    quarantine,
)
from creditloom.plans.ingest.chain import run_pipeline
from creditloom.plans.ingest.extract import extract_source
from creditloom.plans.models import default_risk
from creditloom.plans.models.expected_loss import forecast_losses, fit_loss_model
from creditloom.plans.quality import deletes
from creditloom.plans.runs import last_runs
from creditloom.plans.warehouse import audit, load, metastore
from creditloom.plans.warehouse.export import export_performance
from creditloom.plans.warehouse.model import FACTS
from creditloom.plans.warehouse.star import Warehouse
from creditloom.registry import QUERIES
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook, make_table_reader
from creditloom.sources.database import Database
from creditloom.sources.dump_files import (
    as_single_batch,
    read_database_dumps,
    read_dumps,
)
from creditloom.sources.normalized import NORMALIZED_TABLES
from creditloom.sources.schema import BOOK_TABLES, SOURCE_TABLES, Layout
from creditloom.sources.store import TableStore
from creditloom.streaming.alerts import DelinquencyAlerts
from creditloom.streaming.daily_status import DailyStatus
from creditloom.streaming.decisions import ApplicationDecisions, union_events
from creditloom.streaming.dump_ingest import DumpIngest
from creditloom.streaming.exposure import StateExposure
from creditloom.streaming.inputs import read_dump_stream, read_landing_stream
from creditloom.streaming.performance import LivePerformance

EXIT_FAILED = 1
EXIT_BATCHES_STOPPED = 3

UPDATE_JOBS = {
    "performance": LivePerformance,
    "exposure": StateExposure,
    "daily-status": lambda store, book: DailyStatus(store, book.catalog),
    "alerts": lambda store, book: DelinquencyAlerts(store, book.catalog),
}

_MAX_DISPLAY_ROWS = 50


class UsageError(ValueError):
    """Raised for an invalid combination of command-line arguments."""


def restore(spark: SparkSession, args: Namespace) -> int:
    """Restore each batch of dumps, stopping at its first missing or invalid table."""
    files = read_dumps(spark, args.dumps)
    store = _create_store_with_catalog(spark, args.output, args.catalog)
    if args.one_batch:
        files = as_single_batch(files)
    failures_df = ordered.get_batch_failures(
        ordered.restore_in_chunks(files, store, args.waves, _get_dump_layout(args))
    )
    failure_count = failures_df.count()
    print(
        f"{failure_count} batches stopped; the table {ordered.LEDGER_TABLE} lists all"
    )
    _show(failures_df.orderBy("batch_id"))
    return EXIT_BATCHES_STOPPED if failure_count else 0


def restore_database(spark: SparkSession, args: Namespace) -> int:
    """Restore the dumps of a fully normalized database and publish them as the source folder OUTPUT/source."""
    files = read_database_dumps(spark, args.dumps)
    result = database_restore.restore_database(
        files, args.output, _load_labels(spark, args)
    )
    print(f"stopped: {json.dumps(result.stop)}" if result.stop else result.source.root)
    return EXIT_BATCHES_STOPPED if result.stop else 0


def export_dumps(spark: SparkSession, args: Namespace) -> None:
    """Export the nine source tables as SQL dumps and print the output paths."""
    dump_store = dump_export.export_dumps(
        LoanBook.open(spark, args.source), args.output
    )
    print(
        "\n".join(
            location
            for name in SOURCE_TABLES
            for location in dump_store.locations(name)
        )
    )


def load_dumps(spark: SparkSession, args: Namespace) -> None:
    """Load all dumps into source tables, quarantining invalid and duplicate rows."""
    files = read_dumps(spark, args.dumps)
    store = _create_store_with_catalog(spark, args.output, args.catalog)
    quarantine.load_with_quarantine(files, store, _get_dump_layout(args))
    _show(
        quarantine.build_load_report(files, store, _get_dump_layout(args)).orderBy(
            "source_table"
        )
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the source tables from a database over JDBC."""
    database = Database(
        spark,
        args.url,
        json.loads(args.properties.read_text()) if args.properties else {},
    )
    layout = NORMALIZED_TABLES if args.normalized else BOOK_TABLES
    for table, row_count in extract_source(
        database, TableStore(spark, args.output), layout
    ).items():
        print(f"{table}: {row_count} rows")


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Denormalize the 31 fully normalized tables into a source folder that all jobs can read."""
    read_table = make_table_reader(spark, args.normalized, NORMALIZED_TABLES)
    layouts.consolidate(
        read_table, TableStore(spark, args.output), _load_labels(spark, args)
    )


def normalize(spark: SparkSession, args: Namespace) -> None:
    """Split a source into the 31 fully normalized tables."""
    layouts.normalize(LoanBook.open(spark, args.source), TableStore(spark, args.output))


def purge(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of the source, excluding loans marked as deleted in the update feed."""
    book = LoanBook.open(spark, args.source)
    store = _create_store_with_catalog(spark, args.output, args.source)
    _show(
        deletes.build_purge_report(
            book,
            deletes.purge(
                book, deletes.get_deleted_loan_ids(book["loan_update"]), store
            ),
        )
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in LANDING/<table> or LANDING/dumps."""
    store = TableStore(spark, args.output)

    def read_stream(table: str) -> DataFrame:
        return read_landing_stream(
            spark, f"{args.landing}/{table}", table, args.files_per_batch
        )

    if args.job == "dumps":
        job = DumpIngest(store)
        df = read_dump_stream(spark, f"{args.landing}/dumps", args.files_per_batch)
    elif args.job == "decisions":
        job = ApplicationDecisions(store)
        df = union_events(read_stream("application"), read_stream("loan"))
    else:
        job = UPDATE_JOBS[args.job](store, LoanBook.open(spark, _require_source(args)))
        df = read_stream("loan_update")
    job.start(df, args.every).awaitTermination()
    _show(job.result())


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the star-schema warehouse from source tables."""
    book = LoanBook.open(spark, args.source)
    warehouse = Warehouse.at(spark, args.warehouse)
    if args.apply_updates:
        book = UpdatedBook(book)
    load.load_warehouse(book, warehouse, load.Mode(args.mode), resume=args.resume)
    _show(audit.compute_table_totals(warehouse).orderBy("table_name"))


def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Upsert only the updated loans into a warehouse that was loaded from the same source."""
    warehouse = Warehouse.at(spark, args.warehouse)
    if any(fact.name not in warehouse.store for fact in FACTS):
        raise UsageError(
            f"{args.warehouse} has no facts to merge into; run load-warehouse first"
        )
    load.load_warehouse(
        UpdatedBook(LoanBook.open(spark, args.source)).changed_loans(),
        warehouse,
        load.Mode.UPSERT,
    )
    _show(audit.compute_table_totals(warehouse).orderBy("table_name"))


def chain(spark: SparkSession, args: Namespace) -> None:
    """Ingest dumps, load the warehouse and compute yearly totals, resuming if the previous run failed."""
    lookup_code = LoanBook.open(spark, args.catalog)["lookup_code"]
    _show(
        run_pipeline(
            read_dumps(spark, args.dumps),
            lookup_code,
            args.output,
            resume=not args.from_start,
        )
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the source with the originations fact table; fail on differences not due to date validation."""
    _show(
        audit.reconcile(
            LoanBook.open(spark, args.source), Warehouse.at(spark, args.warehouse)
        )
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Fail if a stored warehouse violates a unique, not-null or foreign key constraint."""
    enforce_constraints(
        [audit.find_key_violations(Warehouse.at(spark, args.warehouse))]
    )
    print("all keys hold")


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the performance fact table as CSV with boolean flags and print the file paths."""
    print(
        "\n".join(
            export_performance(
                Warehouse.at(spark, args.warehouse), args.output
            ).inputFiles()
        )
    )


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse into a metastore database, with both fact tables bucketed by loan."""
    for view, table in metastore.deploy(
        Warehouse.at(spark, args.warehouse), args.database, args.buckets
    ).items():
        print(f"{view} -> {table}")


def status(spark: SparkSession, args: Namespace) -> None:
    """Print a table store's version, table locations, latest run statuses and unused folders as JSON."""
    store = TableStore(spark, args.folder)
    state = {
        "version": store.version,
        "tables": {name: store.locations(name) for name in store.names},
        "last_runs": last_runs(store),
        "unused_folders": store.unused_folders(),
    }
    print(json.dumps(state, indent=2))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's JSON document from a source folder or directly from dumps."""
    if args.dumps and args.normalized:
        read_table = lenient.build_coerced_table_reader(
            read_database_dumps(spark, args.dumps), NORMALIZED_TABLES
        )
        book = layouts.consolidate_tables(spark, read_table, _load_labels(spark, args))
    elif args.normalized:
        read_table = make_table_reader(spark, _require_source(args), NORMALIZED_TABLES)
        book = layouts.consolidate_tables(spark, read_table, _load_labels(spark, args))
    else:
        book = LoanBook.open(spark, _require_source(args))
        if args.dumps:
            book = lenient.read_coerced_book(
                read_dumps(spark, args.dumps), book["lookup_code"]
            )
    write_document(book, args.dumps or args.source, args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against warehouse tables and denormalized source views."""
    if args.warehouse:
        Warehouse.at(spark, args.warehouse).register_views()
    if args.source:
        book = LoanBook.open(spark, args.source)
        for name in VIEWS:
            register_view(book, name)
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a source folder."""
    _write_or_show(QUERIES[args.name](spark, args.source), args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the default-risk scorecard on a source and save it with its test metrics to the folder MODEL."""
    default_risk.score_defaults(LoanBook.open(spark, args.source), args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict the probability of default for every loan in a source using a saved scorecard."""
    _write_or_show(
        default_risk.predict_default_probabilities(
            LoanBook.open(spark, args.source), args.model
        ),
        args.output,
    )


def allocate(spark: SparkSession, args: Namespace) -> None:
    """Publish the capital allocation that maximizes expected margin."""
    book = LoanBook.open(spark, args.source)
    cube = build_cube(aggregate_cells(book))
    if args.forecast:
        updated = UpdatedBook(book)
        forecast = forecast_losses(
            updated,
            fit_loss_model(updated),
            compute_chargeoff_probabilities(updated, [12]),
            months=12,
        )
        cube = with_forecast_losses(cube, forecast)
    cube = materialize(cube, "cube")
    store = TableStore(spark, args.output)
    limits = (
        Limits(**json.loads(args.limits.read_text()))
        if args.limits
        else growth_limits(cube)
    )
    (solution,) = solve(cube, [Scenario(limits)])
    _show(
        check_segments(
            publish_allocation(build_allocation(cube, solution), store), limits
        ).drop("satisfied")
    )
    print(json.dumps(store.notes["outlook"]))


def _load_labels(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return LoanBook.open(spark, args.labels)["lookup_code"] if args.labels else None


def _get_dump_layout(args: Namespace) -> Layout:
    return NORMALIZED_TABLES if args.normalized else SOURCE_TABLES


def _require_source(args: Namespace) -> str:
    if not args.source:
        raise UsageError(f"this use of {args.command} needs --source")
    return args.source


def _create_store_with_catalog(
    spark: SparkSession, output_dir: str, catalog_dir: str | None
) -> TableStore:
    """Create a store and publish the catalog, if given, so the restored tables form a complete source folder."""
    store = TableStore(spark, output_dir)
    if catalog_dir:
        store.publish("lookup_code", LoanBook.open(spark, catalog_dir)["lookup_code"])
    return store


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
