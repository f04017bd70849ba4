"""Select each loan's latest update, apply it to the source and report the changes."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.merge import last_per_key, union_all
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.operators.skew import HotKeys
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook, with_match_flags
from creditloom.sources.schema import (
    SOURCE_TABLES,
    UPDATE_ORDER,
    UPDATE_PAYLOAD,
    UPDATED_TABLES,
)

PAYLOAD_COLUMNS = [field.name for field in UPDATE_PAYLOAD]
_UPDATED_TABLES_BY_NAME = {table.name: table for table in UPDATED_TABLES}


def latest_updates(
    updates: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest update for each loan, including deletions, with the given payload columns."""
    projected = updates.select(
        "loan_id", "update_id", "exported_at", "is_deleted", *columns
    )
    return last_per_key(projected, ["loan_id"], UPDATE_ORDER, *aggregates)


def get_current_versions(updates: DataFrame) -> DataFrame:
    """Return the main fields of each loan's latest update, with the loan's delivery and version counts."""
    return latest_updates(
        updates,
        [
            "application_id",
            "loan_status_id",
            "funded_amount",
            "int_rate",
            "total_pymnt",
            "out_prncp",
        ],
        F.count("*").alias("deliveries"),
        F.count_distinct("update_id").alias("versions"),
    )


class UpdatedBook(LoanBook):
    """A loan book with each loan's latest update applied as an upsert or a delete.

    Each update is a denormalized after-image of a loan's rows in three tables. Loans without updates are
    joined as usual and then unioned with the after-images, which avoids a second shuffle of each table.
    """

    def __init__(self, base_book: LoanBook) -> None:
        super().__init__(base_book.spark, self._updated_table)
        self._earlier = base_book
        self._latest = materialize(
            latest_updates(base_book["loan_update"], PAYLOAD_COLUMNS), "latest-updates"
        )
        self._images = self._latest.filter(~F.col("is_deleted"))

    def changed_loans(self) -> LoanBook:
        """Return a partial book containing only the inserted or updated loans.

        If the warehouse is up to date with the base book, upserting these loans is equivalent to a full
        upsert and avoids joining loans that have no updates.
        """

        def read_changed_rows(name: str) -> DataFrame:
            if name in _UPDATED_TABLES_BY_NAME:
                return self._images.select(*_UPDATED_TABLES_BY_NAME[name].columns)
            if name in SOURCE_TABLES:
                return prefilter_by_keys(
                    self._earlier[name], self._images, SOURCE_TABLES[name].key
                )
            return self._earlier[name]

        return LoanBook(self.spark, read_changed_rows, is_partial=True)

    def _updated_table(self, name: str) -> DataFrame:
        if name not in _UPDATED_TABLES_BY_NAME:
            return self._earlier[name]
        return self._overlaid(self._earlier[name], self._images)

    def _joined_by_loan(
        self,
        tables: Sequence[str],
        lookups: Sequence[str],
        extra_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        upserts = with_match_flags(
            self._with_codes(self._images, lookups), *_UPDATED_TABLES_BY_NAME
        )
        upserts = self._with_sides(
            upserts,
            [name for name in tables if name not in _UPDATED_TABLES_BY_NAME],
            extra_dfs,
        )
        return self._overlaid(
            self._earlier.loans_with(*tables, codes=lookups, beside=extra_dfs), upserts
        )

    def _overlaid(self, base_df: DataFrame, upserts: DataFrame) -> DataFrame:
        unchanged = base_df.join(self._latest.select("loan_id"), "loan_id", "left_anti")
        return unchanged.unionByName(upserts.select(*base_df.columns))

    @cached_property
    def _hot_applications(self) -> HotKeys:
        """Skewed application IDs, sampled from the stored tables to avoid running their join."""
        return HotKeys.find(
            union_all([self._earlier["loan"], self._images]), ["application_id"]
        )


def build_change_report(book: LoanBook) -> DataFrame:
    """Compare each loan's latest update with the source and return the change type and changed columns."""
    columns = sorted(PAYLOAD_COLUMNS)
    loans = book.loans_with("loan_terms", "payment_status_snapshot")
    in_source = F.col("stored").isNotNull()
    is_deleted = F.col("is_deleted")
    differences = [
        F.when(~F.col(column).eqNullSafe(F.col(f"stored.{column}")), column)
        for column in columns
    ]
    changed_columns = F.when(
        in_source & ~is_deleted, F.array_compact(F.array(*differences))
    ).otherwise(F.array())
    change_type = (
        F.when(is_deleted, F.when(in_source, "deleted").otherwise("never_loaded"))
        .when(~in_source, "new")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return (
        latest_updates(book["loan_update"], columns)
        .join(
            loans.select("loan_id", F.struct(*columns).alias("stored")),
            "loan_id",
            "left",
        )
        .withColumn("changed_columns", changed_columns)
        .select("loan_id", change_type.alias("change"), "changed_columns")
    )
