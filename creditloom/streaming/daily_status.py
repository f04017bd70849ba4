"""Streaming counts of updates and distinct loans by export day and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import utc_day
from creditloom.functions.numbers import total
from creditloom.operators.merge import union_all, filter_new_records
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.runtime.scratch import Scratch
from creditloom.sources.catalog import Catalog
from creditloom.sources.constants import create_empty_df
from creditloom.sources.ranges import RangePartitionedTable
from creditloom.sources.store import TableFiles, TableStore
from creditloom.streaming.job import StreamJob

DAILY = "daily_status"
# The range key sorts by day first, so a batch reads only its own days and a late row adds one more partition.
SEEN_KEYS = RangePartitionedTable(
    "sightings",
    "shiftleft(bigint(unix_date(export_day)), 32) + pmod(xxhash64(id), 4294967296)",
)

_GROUP_KEYS = ("export_day", "loan_status")
_COUNT_COLUMNS = ("updates", "loans", "on_payment_plan")
_DAILY_SCHEMA = (
    "export_day date, loan_status string, updates bigint, loans bigint, on_payment_plan bigint,"
    " last_exported_at timestamp"
)


class DailyStatus(StreamJob):
    """Maintain exact daily counts that include late-arriving records and ignore duplicates.

    Each update yields two keys within its day and status: its update ID and its loan ID. Only previously
    unseen keys are stored and added to the totals, so distinct counts can be computed as sums.
    """

    FEED_COLUMNS = (
        "update_id",
        "loan_id",
        "exported_at",
        "is_deleted",
        "loan_status_id",
        "pymnt_plan",
    )

    def __init__(self, store: TableStore, catalog: Catalog) -> None:
        super().__init__(store)
        self._catalog = catalog

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select(*self.FEED_COLUMNS).filter(~F.col("is_deleted"))

    def changes(self, batch_df: DataFrame, scratch: Scratch) -> dict[str, TableFiles]:
        is_update_key = F.col("kind") == 0
        batch_keys_df = (
            self._catalog.attach(batch_df, "loan_status", loan_status=F.col("code"))
            .select(
                "*", F.posexplode(F.array("update_id", "loan_id")).alias("kind", "id")
            )
            .select(
                utc_day("exported_at").alias("export_day"),
                "loan_status",
                "id",
                is_update_key.cast("int").alias("updates"),
                (~is_update_key).cast("int").alias("loans"),
                F.when(is_update_key & (F.col("pymnt_plan") != 0), 1).alias(
                    "on_payment_plan"
                ),
                F.when(is_update_key, F.col("exported_at")).alias("last_exported_at"),
            )
        )
        batch_keys_df = scratch.keep(batch_keys_df.distinct())
        partitions = SEEN_KEYS.touched_by(self.store, batch_keys_df)
        seen_keys_df = prefilter_by_keys(
            partitions.read(batch_keys_df.schema), batch_keys_df, "id"
        )
        new_keys_df = scratch.keep(
            filter_new_records(
                batch_keys_df, seen_keys_df, [*_GROUP_KEYS, "updates", "id"]
            )
        )
        totals_df = (
            union_all([self.result(), new_keys_df])
            .groupBy(*_GROUP_KEYS)
            .agg(
                *(total(name).alias(name) for name in _COUNT_COLUMNS),
                F.max("last_exported_at").alias("last_exported_at")
            )
        )
        return {
            SEEN_KEYS.name: partitions.extended_by(new_keys_df),
            DAILY: self.store.stage(DAILY, totals_df),
        }

    def result(self) -> DataFrame:
        return (
            self.store.read(DAILY)
            if DAILY in self.store
            else create_empty_df(self.store.spark, _DAILY_SCHEMA)
        )
