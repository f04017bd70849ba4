"""Restore the dumps of a fully normalized database into source tables that all jobs can read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.sizing import broadcast_if_small
from creditloom.operators.skew import HotKeys, join_parents
from creditloom.plans.ingest import layouts, ordered
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import create_empty_df
from creditloom.sources.normalized import (
    BORROWER,
    LISTING,
    LOOKUP_TABLES,
    NORMALIZED_TABLES,
)
from creditloom.sources.schema import BOOK_TABLES, LOOKUPS, SOURCE_TABLES, code_column
from creditloom.sources.store import TableStore

_LOAN_DETAILS = """
    loan_id application_id application_date decision_date external_borrower_key url initial_list_status_code
    purpose_code application_type_code verification_status_code policy_code disbursement_method_code
    loan_status_code grade_code sub_grade_code term_months emp_title original_text years
    home_ownership_code home_ownership_name state_code state_name zip3 annual_inc dti open_acc revol_util
    funded_amount int_rate total_pymnt settlement_status_code settlement_amount
    hardship_type_code hardship_status_code hardship_loan_status_code hardship_amount
""".split()


@dataclass(frozen=True)
class RestoredDatabase:
    """Stores for the 31 normalized tables and the source. If the restore failed, ``stop`` has the table and reason."""

    tables: TableStore
    source: TableStore
    stop: dict[str, str | None] | None

    def book(self) -> LoanBook:
        """Return the consolidated source, or an empty book if the restore failed."""
        spark = self.source.spark
        if self.stop:
            return LoanBook(
                spark, lambda name: create_empty_df(spark, BOOK_TABLES[name].schema)
            )
        return LoanBook.open(spark, self.source.root)

    def loan_details(self) -> DataFrame:
        """Return every loan with its codes, labels, borrower and listing, for inspecting the restored data."""
        book = self.book()
        code = F.col("code")
        label = F.col("display_name")
        attributes = {
            **{lookup: {code_column(lookup): code} for lookup in LOOKUPS},
            "term": {"term_months": code.cast("int")},
            "emp_length": {"original_text": code, "years": F.col("emp_years")},
            "home_ownership": {
                "home_ownership_code": code,
                "home_ownership_name": label,
            },
            "state": {"state_code": code, "state_name": label},
        }
        loans = book.loans_with(*(name for name in SOURCE_TABLES if name != "loan"))
        for lookup, columns in attributes.items():
            loans = book.catalog.attach(loans, lookup, **columns)
        detail_columns = [column for column in loans.columns if column in _LOAN_DETAILS]
        details = materialize(
            loans.select(*detail_columns, BORROWER.key, LISTING.key), "restored-loans"
        )

        def with_parent(df: DataFrame, name: str) -> DataFrame:
            keys = [NORMALIZED_TABLES[name].key]
            parent = self._table(name)
            return join_parents(
                df,
                [parent],
                keys,
                spread_by="loan_id",
                hot_keys=lambda: HotKeys.find(details, keys),
            )

        statuses = LOOKUP_TABLES["initial_list_status"]
        joined = with_parent(with_parent(details, BORROWER.name), LISTING.name)
        return joined.join(
            broadcast_if_small(self._table(statuses.name)), statuses.key, "left"
        ).select(*_LOAN_DETAILS)

    def _table(self, name: str) -> DataFrame:
        return self.tables.read_all([name], NORMALIZED_TABLES[name].schema)


def restore_database(
    files: DataFrame, output_dir: str, labels: DataFrame | None = None
) -> RestoredDatabase:
    """Restore one batch of dumps into ``output_dir/normalized`` and consolidate it into ``output_dir/source``.

    The restore stops at the first table, in dependency order, that has no file or fails validation, and the ledger
    records the reason. The source and its catalog are published atomically, and only if all 31 tables were restored.
    """
    tables, source = (
        TableStore(files.sparkSession, f"{output_dir}/{name}")
        for name in ("normalized", "source")
    )
    ledger = ordered.restore_batches(files, tables, NORMALIZED_TABLES, from_start=True)
    failures_first = ledger.orderBy(F.col("status") == ordered.LOADED, "position")
    first = failures_first.select(
        "source_table", "status", "file_name", "reason"
    ).first()
    no_files = {
        "source_table": BORROWER.name,
        "status": ordered.MISSING,
        "file_name": None,
        "reason": "no file",
    }
    failure = (
        no_files
        if first is None
        else None if first["status"] == ordered.LOADED else first.asDict()
    )
    tables.commit(notes={"stop": failure})
    if not failure:
        layouts.consolidate(
            lambda name: tables.read_all([name], NORMALIZED_TABLES[name].schema),
            source,
            labels,
        )
    return RestoredDatabase(tables, source, failure)
