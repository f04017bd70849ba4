"""Streaming upserts from the update feed into the performance fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.merge import last_per_key
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.plans.warehouse.dimensions import (
    get_date_span,
    load_calendar,
    load_codes,
)
from creditloom.plans.warehouse.facts import (
    SurrogateKeyMap,
    build_fact_rows,
    nullify_invalid_joined_rows,
    fact_rows,
    has_no_invalid_dates,
)
from creditloom.plans.warehouse.model import PERFORMANCE
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources.book import LoanBook
from creditloom.sources.ranges import RangePartitionedTable, Ranges
from creditloom.sources.schema import PAYMENT_STATUS_SNAPSHOT as PAYMENTS
from creditloom.sources.schema import UPDATE_ORDER
from creditloom.sources.store import TableFiles, TableStore
from creditloom.streaming.job import StreamJob

LIVE_FACT = RangePartitionedTable("fact_performance_live", "loan_id")

_CASE_TABLES = ("settlement_case", "hardship_case")


class LivePerformance(StreamJob):
    """Seed the fact table from the loan book, then upsert each loan's latest valid update regardless of arrival order.

    Deletes and updates with an invalid decision date are ignored. The store also holds the fact table's
    dimensions, and the date dimension is extended to cover new payment dates.
    """

    FEED_COLUMNS = (
        *UPDATE_ORDER,
        "is_deleted",
        "decision_date",
        "loan_status_id",
        *PAYMENTS.columns,
    )

    def __init__(self, store: TableStore, book: LoanBook) -> None:
        super().__init__(store)
        self._book = book
        self._warehouse = Warehouse(store)
        load_codes(self._warehouse, book.catalog, PERFORMANCE.lookups)
        self._keys = SurrogateKeyMap(book.catalog, self._warehouse)
        if LIVE_FACT.name not in store:
            null_version_columns = {
                "exported_at": F.lit(None).cast("timestamp"),
                "update_id": F.lit(None).cast("bigint"),
            }
            initial_df = fact_rows(book, PERFORMANCE, self._keys).withColumns(
                null_version_columns
            )
            date_span_df = get_date_span(book, PERFORMANCE.source_dates)
            store.commit(
                replace=self._with_calendar(
                    LIVE_FACT.anew(store, book["loan"]), initial_df, date_span_df
                )
            )

    def relevant(self, df: DataFrame) -> DataFrame:
        valid_df = df.filter(~F.col("is_deleted") & has_no_invalid_dates("loan"))
        return valid_df.select(*UPDATE_ORDER, "loan_status_id", *PAYMENTS.columns)

    def changes(self, batch_df: DataFrame, scratch: Scratch) -> dict[str, TableFiles]:
        loans_df = latest_df = scratch.keep(
            last_per_key(batch_df, ["loan_id"], UPDATE_ORDER)
        )
        for name in _CASE_TABLES:
            loans_df = loans_df.join(
                prefilter_by_keys(self._book[name], latest_df, "loan_id"),
                "loan_id",
                "left",
            )
        incoming_df = build_fact_rows(
            nullify_invalid_joined_rows(loans_df, PERFORMANCE.side_tables),
            PERFORMANCE,
            self._keys,
            UPDATE_ORDER,
        )
        partitions = LIVE_FACT.touched_by(self.store, latest_df)
        merged_df = last_per_key(
            partitions.read(incoming_df.schema).unionByName(incoming_df),
            ["loan_id"],
            UPDATE_ORDER,
        )
        date_span_df = get_date_span(
            self._book.replace({PAYMENTS.name: latest_df}), PAYMENTS.dates
        ).dropna()
        return self._with_calendar(partitions, merged_df, date_span_df)

    def result(self) -> DataFrame:
        """Return the full fact table with its surrogate keys and each row's source ``update_id``, if any."""
        return self.store.read(LIVE_FACT.name)

    def _with_calendar(
        self, partitions: Ranges, fact_df: DataFrame, date_span_df: DataFrame
    ) -> dict[str, TableFiles]:
        writes = {
            "days": lambda: load_calendar(self._warehouse, date_span_df),
            "rows": lambda: partitions.replaced_by(fact_df),
        }
        return {LIVE_FACT.name: run_concurrently(self.store.spark, writes)["rows"]}
