"""Ingest jobs that read from a source directory and write their tables to new scratch stores."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.ingest import (
    chain,
    dump_export,
    layouts,
    lenient,
    ordered,
    quarantine,
)
from creditloom.plans.ingest.database_restore import restore_database
from creditloom.plans.quality.profile import compute_table_stats
from creditloom.runtime.scratch import Scratch
from creditloom.sources import dumps
from creditloom.sources.book import LoanBook
from creditloom.sources.dump_files import read_database_dumps, read_dumps
from creditloom.sources.schema import PAYMENT_STATUS_SNAPSHOT
from creditloom.sources.store import TableStore


def dump_tuples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw values of every tuple in the dumps."""
    return dumps.tuples(read_dumps(spark, source_dir)).select(
        "file_name", "source_table", "tuple_no", "fields"
    )


def dump_coerced_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read typed payment rows from the dumps, coercing unparseable numbers and dates to null."""
    return lenient.read_coerced_rows(
        read_dumps(spark, source_dir), PAYMENT_STATUS_SNAPSHOT
    )


def source_load_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a strict restore and return the load status per batch and table."""
    ledger = ordered.restore_batches(
        read_dumps(spark, source_dir), TableStore.in_scratch(spark, "restore")
    )
    return ledger.drop("file_name", "reason")


def source_load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all dumps and return the loaded and quarantined record counts per table."""
    files = read_dumps(spark, source_dir)
    store = TableStore.in_scratch(spark, "restore")
    quarantine.load_with_quarantine(files, store)
    return quarantine.build_load_report(files, store)


def source_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize the source into 31 tables and return their row and null counts."""
    store = TableStore.in_scratch(spark, "normalized")
    layouts.normalize(LoanBook.open(spark, source_dir), store)
    return compute_table_stats(store)


def normalized_dump_restore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore and consolidate the dumps of the 31 normalized tables, then return the details of every loan."""
    files = read_database_dumps(spark, source_dir)
    labels = LoanBook.open(spark, source_dir)["lookup_code"]
    return restore_database(
        files, Scratch(spark, "database").location, labels
    ).loan_details()


def source_dump_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the source as SQL dumps and read back the tuple written for each row."""
    store = dump_export.export_dumps(
        LoanBook.open(spark, source_dir), Scratch(spark, "dumps").location
    )
    return dump_export.read_exported_tuples(store)


def dumps_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse from the dumps and return totals by year and purpose."""
    lookup_code = LoanBook.open(spark, source_dir)["lookup_code"]
    return chain.run_pipeline(
        read_dumps(spark, source_dir), lookup_code, Scratch(spark, "chain").location
    )
