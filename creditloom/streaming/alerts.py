"""Streaming alerts for updates that move a loan from current to a risky status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.credit import CURRENT, RISKY_STATUSES
from creditloom.operators.merge import upsert_records, union_all
from creditloom.operators.ordered import OrderedGroups, previous_row
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources.catalog import Catalog
from creditloom.sources.ranges import RangePartitionedTable
from creditloom.sources.schema import UPDATE_ORDER
from creditloom.sources.store import TableFiles, TableStore
from creditloom.streaming.job import StreamJob

HISTORY = RangePartitionedTable("update_history", "loan_id")
ALERTS = RangePartitionedTable("alerts", "loan_id")

_ALERT_SCHEMA = (
    "update_id bigint, loan_id bigint, exported_at timestamp, loan_status string, out_prncp decimal(16,2),"
    " previous_update_id bigint"
)


class DelinquencyAlerts(StreamJob):
    """Raise an alert when a loan's status goes from current to risky between consecutive updates in export order.

    A late-arriving update becomes the predecessor of the next update, so it can raise or retract
    an alert. Each batch evaluates only its new updates and their immediate successors.
    """

    FEED_COLUMNS = (
        *UPDATE_ORDER,
        "loan_id",
        "is_deleted",
        "loan_status_id",
        "out_prncp",
    )

    def __init__(self, store: TableStore, catalog: Catalog) -> None:
        super().__init__(store)
        self._catalog = catalog

    def relevant(self, df: DataFrame) -> DataFrame:
        status = F.when(~F.col("is_deleted"), F.col("loan_status_id")).alias(
            "loan_status_id"
        )
        return df.select(*UPDATE_ORDER, "loan_id", status, "out_prncp")

    def changes(self, batch_df: DataFrame, scratch: Scratch) -> dict[str, TableFiles]:
        history_partitions = HISTORY.touched_by(self.store, batch_df)
        updates_df = scratch.keep(
            self._with_neighbours(batch_df, history_partitions.read(batch_df.schema))
        )
        transitions_df = OrderedGroups(
            ["loan_id"], UPDATE_ORDER, like=updates_df
        ).annotate(
            self._catalog.attach(updates_df, "loan_status", loan_status=F.col("code")),
            previous=previous_row("update_id", "loan_status", "is_new"),
        )
        is_new = F.col("is_new")
        is_raised = F.col("previous.loan_status").eqNullSafe(CURRENT)
        needs_evaluation = F.when(is_new, is_raised).otherwise(F.col("previous.is_new"))
        alert_changes_df = transitions_df.filter(
            F.col("loan_status").isin(*RISKY_STATUSES) & needs_evaluation
        ).select(
            *("update_id", "loan_id", "exported_at", "loan_status", "out_prncp"),
            F.col("previous.update_id").alias("previous_update_id"),
            is_raised.alias("is_raised"),
        )
        writes = {
            HISTORY.name: lambda: history_partitions.extended_by(
                updates_df.filter(is_new).drop("is_new")
            ),
            ALERTS.name: lambda: self._alerts_after(scratch.keep(alert_changes_df)),
        }
        return run_concurrently(self.store.spark, writes)

    def result(self) -> DataFrame:
        return ALERTS.read(self.store, StructType.fromDDL(_ALERT_SCHEMA))

    def _alerts_after(self, alert_changes_df: DataFrame) -> TableFiles:
        partitions = ALERTS.touched_by(self.store, alert_changes_df)
        existing_df = partitions.read(StructType.fromDDL(_ALERT_SCHEMA)).withColumn(
            "is_raised", F.lit(True)
        )
        return partitions.replaced_by(
            upsert_records(existing_df, alert_changes_df, "update_id")
            .filter("is_raised")
            .drop("is_raised")
        )

    @staticmethod
    def _with_neighbours(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return the deduplicated batch plus each loan's stored updates within or adjacent to its batch range."""
        sort_key = F.struct(*UPDATE_ORDER)
        bounds_df = batch_df.groupBy("loan_id").agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
        existing_df = prefilter_by_keys(history_df, batch_df, "loan_id")
        existing_df = join_parents(
            existing_df, [bounds_df], ["loan_id"], spread_by="update_id", how="inner"
        )
        side = (
            F.when(sort_key < F.col("first"), -1)
            .when(sort_key > F.col("last"), 1)
            .otherwise(0)
        )
        combined_df = union_all(
            [
                existing_df.select(
                    *batch_df.columns, side.alias("side"), F.lit(False).alias("is_new")
                ),
                batch_df.withColumns({"side": F.lit(0), "is_new": F.lit(True)}),
            ]
        )
        # The struct sorts by update order, with a stored row ahead of its duplicate in the batch.
        row = F.struct(*batch_df.columns, "is_new")
        nearest_row = F.when(F.col("side") < 0, F.max(row)).otherwise(F.min(row))
        grouped = combined_df.groupBy(
            "loan_id",
            "side",
            F.when(F.col("side") == 0, F.col("update_id")).alias("slot"),
        )
        return grouped.agg(nearest_row.alias("row")).select("row.*")
