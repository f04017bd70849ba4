"""Data-quality jobs that read from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.quality import (
    deletes,
    dump_checks,
    plausibility,
    profile,
    source_checks,
)
from creditloom.sources.book import LoanBook
from creditloom.sources.dump_files import read_dumps
from creditloom.sources.store import TableStore


def dq_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate, null and invalid primary keys across all dumps."""
    return dump_checks.find_primary_key_violations(read_dumps(spark, source_dir))


def dq_column_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every dump column against its type, length and NOT NULL constraints."""
    return dump_checks.check_column_conformance(read_dumps(spark, source_dir))


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key in the source model."""
    return source_checks.check_foreign_keys(
        LoanBook.open(spark, source_dir), TableStore.in_scratch(spark, "audit")
    )


def dq_unique_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find codes and external keys that collide when case and accents are ignored."""
    return source_checks.find_code_collisions(LoanBook.open(spark, source_dir))


def dq_date_guards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, invalid and valid values in every date column."""
    return source_checks.profile_dates(LoanBook.open(spark, source_dir))


def dq_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, ranges, and NOT NULL or length violations for every column of the typed source tables."""
    return profile.profile_columns(LoanBook.open(spark, source_dir))


def dq_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each business rule, such as a decision date before the application date."""
    book = LoanBook.open(spark, source_dir)
    store = TableStore.in_scratch(spark, "rules")
    return plausibility.check_rules(book, plausibility.get_business_rules(), store)


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report row counts per table before and after purging loans deleted in the update feed."""
    book = LoanBook.open(spark, source_dir)
    purged_book = deletes.purge(
        book,
        deletes.get_deleted_loan_ids(book["loan_update"]),
        TableStore.in_scratch(spark, "purged"),
    )
    return deletes.build_purge_report(book, purged_book)


def restrict_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which catalog codes are still referenced and which may be deleted."""
    return deletes.count_code_references(LoanBook.open(spark, source_dir))
