"""Streaming lending and risk exposure totals by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import is_risky
from creditloom.functions.numbers import sum_money, total
from creditloom.operators.merge import last_per_key, upsert_records, union_all
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources.book import LoanBook
from creditloom.sources.ranges import RangePartitionedTable
from creditloom.sources.schema import UPDATE_ORDER
from creditloom.sources.store import TableFiles, TableStore
from creditloom.streaming.job import StreamJob

TOTALS = "state_exposure"
POSITIONS = RangePartitionedTable("positions", "loan_id")


class StateExposure(StreamJob):
    """Maintain one position per loan, upserted from its latest update. Deleted loans have no exposure.

    Each batch subtracts the replaced holdings from the totals and adds the new ones, so the full loan book
    is aggregated only once, during the initial load.
    """

    FEED_COLUMNS = (
        *UPDATE_ORDER,
        "loan_id",
        "is_deleted",
        "application_id",
        "loan_status_id",
        "funded_amount",
        "out_prncp",
    )

    def __init__(self, store: TableStore, book: LoanBook) -> None:
        super().__init__(store)
        self._book = book
        if TOTALS not in store:
            initial_df = book.loans_with(
                "loan_terms", "payment_status_snapshot", "application_address"
            ).withColumns(
                {
                    "exported_at": F.lit(None).cast("timestamp"),
                    "update_id": F.lit(None).cast("bigint"),
                    "is_deleted": F.lit(False),
                }
            )
            position_files = POSITIONS.anew(store, book["loan"]).replaced_by(
                self._positions(initial_df)
            )
            totals_df = _aggregate_totals(
                [_compute_exposure_deltas(store.open(position_files), "holding", 1)]
            )
            store.commit(
                replace={
                    POSITIONS.name: position_files,
                    TOTALS: store.stage(TOTALS, totals_df),
                }
            )

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select(*self.FEED_COLUMNS)

    def changes(self, batch_df: DataFrame, scratch: Scratch) -> dict[str, TableFiles]:
        latest_df = scratch.keep(last_per_key(batch_df, ["loan_id"], UPDATE_ORDER))
        addresses_df = prefilter_by_keys(
            self._book["application_address"], latest_df, "application_id"
        )
        incoming_df = self._positions(
            join_parents(
                latest_df, [addresses_df], ["application_id"], spread_by="loan_id"
            )
        )
        partitions = POSITIONS.touched_by(self.store, latest_df)
        positions_df = partitions.read(incoming_df.schema)
        existing_df = prefilter_by_keys(positions_df, latest_df, "loan_id").select(
            "loan_id",
            F.struct(*UPDATE_ORDER).alias("stored_version"),
            F.col("holding").alias("replaced"),
        )
        is_newer = F.col("stored_version").isNull() | (
            F.struct(*UPDATE_ORDER) > F.col("stored_version")
        )
        changes_df = scratch.keep(
            incoming_df.join(existing_df, "loan_id", "left")
            .filter(is_newer)
            .drop("stored_version")
        )
        totals_df = _aggregate_totals(
            [
                self.result(),
                _compute_exposure_deltas(changes_df, "holding", 1),
                _compute_exposure_deltas(changes_df, "replaced", -1),
            ]
        )
        writes = {
            POSITIONS.name: lambda: partitions.replaced_by(
                upsert_records(positions_df, changes_df.drop("replaced"), "loan_id")
            ),
            TOTALS: lambda: self.store.stage(TOTALS, totals_df),
        }
        return run_concurrently(self.store.spark, writes)

    def result(self) -> DataFrame:
        return self.store.read(TOTALS)

    def _positions(self, loans_df: DataFrame) -> DataFrame:
        holding = F.struct(
            "state_code", is_risky().alias("is_risky"), "funded_amount", "out_prncp"
        )
        loans_df = self._book.catalog.with_codes(loans_df, "state", "loan_status")
        return loans_df.select(
            "loan_id",
            *UPDATE_ORDER,
            F.when(~F.col("is_deleted"), holding).alias("holding"),
        )


def _compute_exposure_deltas(
    positions_df: DataFrame, holding_column: str, sign: int
) -> DataFrame:
    holdings_df = positions_df.filter(F.col(holding_column).isNotNull()).select(
        f"{holding_column}.*"
    )
    return holdings_df.select(
        "state_code",
        F.lit(sign).alias("loans"),
        F.when(F.col("is_risky"), sign).alias("risky_loans"),
        (sign * F.col("funded_amount").cast("bigint")).alias("funded"),
        (sign * F.col("out_prncp")).alias("outstanding"),
    )


def _aggregate_totals(dfs: list[DataFrame]) -> DataFrame:
    sum_exprs = [total(name).alias(name) for name in ("loans", "risky_loans", "funded")]
    totals_df = (
        union_all(dfs)
        .groupBy("state_code")
        .agg(*sum_exprs, sum_money("outstanding").alias("outstanding"))
    )
    return totals_df.filter(F.col("loans") > 0)
