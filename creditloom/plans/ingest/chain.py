"""End-to-end pipeline: restore dumps to source tables, load the warehouse and compute yearly totals."""

from pyspark.sql import DataFrame

from creditloom.operators.constraints import (
    enforce_constraints,
    find_null_violations,
    find_duplicate_keys,
)
from creditloom.plans.ingest.quarantine import load_with_quarantine
from creditloom.plans.runs import Run
from creditloom.plans.warehouse.load import load_warehouse
from creditloom.plans.warehouse.reports import totals_by_year_and_purpose
from creditloom.plans.warehouse.star import Warehouse
from creditloom.sources.book import LoanBook
from creditloom.sources.schema import SOURCE_TABLES
from creditloom.sources.store import TableStore

JOB = "dumps_to_warehouse"
TOTALS = "totals_by_year_and_purpose"


def run_pipeline(
    files: DataFrame, lookup_code: DataFrame, output_dir: str, *, resume: bool = True
) -> DataFrame:
    """Write ``source``, ``warehouse`` and ``reports`` under ``output_dir`` and return the totals.

    After a failure, the next call resumes after the last completed step unless ``resume`` is false.
    """
    spark = files.sparkSession
    source_dir = f"{output_dir}/source"
    warehouse = Warehouse.at(spark, f"{output_dir}/warehouse")
    reports = TableStore(spark, f"{output_dir}/reports")
    with Run(reports, JOB, resume=resume) as run:
        run.step(
            "restore",
            lambda: load_with_quarantine(files, TableStore(spark, source_dir)),
        )
        book = LoanBook.open(spark, source_dir).replace({"lookup_code": lookup_code})
        run.step("check", lambda: check_source_keys(book))
        run.step("warehouse", lambda: load_warehouse(book, warehouse))
        run.step(
            "totals",
            lambda: reports.publish(TOTALS, totals_by_year_and_purpose(warehouse)),
        )
    return reports.read(TOTALS)


def check_source_keys(book: LoanBook) -> None:
    """Raise ``ConstraintViolation`` if any source table has a null or duplicate primary key."""
    keys = book.keys_of(*SOURCE_TABLES)
    enforce_constraints(
        [
            find_duplicate_keys(keys, "source", keys.columns),
            find_null_violations(keys, "source", ["key"]),
        ]
    )
