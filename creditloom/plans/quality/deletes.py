"""Delete rules of the source model: ON DELETE CASCADE for loans and applications, RESTRICT for codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.constraints import count_foreign_keys
from creditloom.operators.merge import union_all
from creditloom.plans.history.versions import latest_updates
from creditloom.plans.quality.source_checks import get_child_tables
from creditloom.runtime.scratch import Scratch
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import create_literal_df
from creditloom.sources.schema import SOURCE_TABLES
from creditloom.sources.store import TableStore


def get_deleted_loan_ids(updates: DataFrame) -> DataFrame:
    """Return the IDs of loans whose latest update is a deletion."""
    return latest_updates(updates, []).filter("is_deleted").select("loan_id")


def purge(book: LoanBook, loan_ids: DataFrame, store: TableStore) -> LoanBook:
    """Cascade-delete the given loans, publish the result in one commit and return it as a new book.

    A loan's child rows are deleted with it. Deleting an application's last loan also deletes the application
    and its child rows. Unknown IDs are ignored, existing orphan rows are kept, and the input is not modified.
    """
    delete_markers = (
        loan_ids.select("loan_id").distinct().withColumn("is_purged", F.lit(True))
    )
    loans = book["loan"].select("loan_id", "application_id")
    with Scratch(book.spark, "purge") as scratch:
        purged_loans = scratch.keep(
            loans.join(delete_markers, "loan_id").drop("application_id")
        )
        fully_purged = (
            loans.join(purged_loans, "loan_id", "left")
            .groupBy("application_id")
            .agg((F.count("is_purged") == F.count("*")).alias("is_purged"))
            .filter("is_purged")
        )
        purged_applications = scratch.keep(
            fully_purged.join(
                book["application"].select("application_id"), "application_id"
            )
        )
        purged_by_key = {"loan_id": purged_loans, "application_id": purged_applications}
        remaining = {
            name: book[name].join(purged_by_key[t.key], t.key, "left_anti")
            for name, t in SOURCE_TABLES.items()
        }
        store.commit(replace=store.stage_all(remaining))
    return book.replace({name: store.read(name) for name in SOURCE_TABLES})


def build_purge_report(before: LoanBook, after: LoanBook) -> DataFrame:
    """Report row counts per source table before and after a purge."""
    dfs = [
        create_literal_df(
            before.spark, [(name,) for name in SOURCE_TABLES], "source_table string"
        ),
        before.keys_of(*SOURCE_TABLES).select(
            "source_table", F.lit(True).alias("before")
        ),
        after.keys_of(*SOURCE_TABLES).select(
            "source_table", F.lit(True).alias("after")
        ),
    ]
    return (
        union_all(dfs)
        .groupBy("source_table")
        .agg(
            F.count("before").alias("rows_before"),
            (F.count("before") - F.count("after")).alias("rows_deleted"),
            F.count("after").alias("rows_after"),
        )
    )


def count_code_references(book: LoanBook) -> DataFrame:
    """Count the rows that reference each catalog code. Only unreferenced codes may be deleted."""
    reference_counts = (
        union_all(
            count_foreign_keys(child.rows, child.lookups)
            for child in get_child_tables(book)
            if child.lookups
        )
        .groupBy(F.col("parent").alias("lookup_name"), F.col("value").alias("code_id"))
        .agg(F.sum("row_count").alias("uses"))
    )
    return book.catalog.rows.join(
        reference_counts, ["lookup_name", "code_id"], "left"
    ).select(
        "lookup_name",
        "code_id",
        "code",
        zero_if_null("uses").alias("referencing_rows"),
        F.isnull("uses").alias("may_delete"),
    )
