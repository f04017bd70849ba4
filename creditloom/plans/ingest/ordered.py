"""Restore each batch of dumps independently, in table order, stopping at its first missing or invalid table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.numbers import total
from creditloom.operators.merge import union_all
from creditloom.operators.sizing import broadcast_if_small
from creditloom.plans.ingest.quarantine import DUPLICATE_KEY_REASON
from creditloom.runtime.scratch import Scratch
from creditloom.sources import dumps
from creditloom.sources.schema import SOURCE_TABLES, Layout
from creditloom.sources.store import TableStore

LEDGER_TABLE = "restore_ledger"
LOADED = "loaded"
MISSING = "missing"
FAILED = "failed"
SKIPPED = "skipped"

# A restore unit is one table of one batch. It loads or fails atomically.
_RESTORE_UNIT_KEY = ["batch_id", "source_table"]
_LEDGER_SCHEMA = (
    "batch_id bigint, source_table string, position int, status string, rows_loaded bigint,"
    " file_name string, reason string"
)


def restore_batches(
    files: DataFrame,
    store: TableStore,
    layout: Layout = SOURCE_TABLES,
    *,
    from_start: bool = False
) -> DataFrame:
    """Append the tables that pass validation to the store and return the ledger of all batches seen so far.

    The ledger has one row per batch and table, with the file and reason for each failure, and is committed
    atomically with the data. Tables marked as loaded are never read again, so reruns are idempotent and a
    batch whose dump was repaired resumes where it stopped. ``from_start`` ignores and overwrites the
    store's existing contents.
    """
    previous_ledger = store.read_all(
        [] if from_start else [LEDGER_TABLE], StructType.fromDDL(_LEDGER_SCHEMA)
    )
    files = dumps.filter_files_by_layout(files, layout)
    batches = files.select("batch_id").distinct()
    completed = previous_ledger.filter(F.col("status") == LOADED)
    pending = files.join(
        broadcast_if_small(completed.select(*_RESTORE_UNIT_KEY)),
        _RESTORE_UNIT_KEY,
        "left_anti",
    )
    with Scratch(store.spark, "dumps") as scratch:
        checked = scratch.keep(dumps.checked(pending, layout), "source_table")
        unit_results = [
            batches.withColumn("source_table", F.explode(F.lit(list(layout)))),
            completed.join(batches, "batch_id", "left_semi").select(
                *_RESTORE_UNIT_KEY, F.col("rows_loaded").alias("tuples")
            ),
            pending.select(*_RESTORE_UNIT_KEY, F.lit(0).alias("tuples")),
            _summarize_checks_by_key(checked),
        ]
        other_batches = previous_ledger.join(batches, "batch_id", "left_anti")
        ledger = store.stage(
            LEDGER_TABLE,
            _build_ledger(union_all(unit_results), layout).unionByName(other_batches),
        )

        loaded_units = (
            store.open(ledger)
            .filter(F.col("status") == LOADED)
            .select(*_RESTORE_UNIT_KEY)
        )
        accepted = checked.join(
            broadcast_if_small(loaded_units), _RESTORE_UNIT_KEY, "left_semi"
        )
        dfs = {
            name: dumps.cast_to_schema(accepted, table, "batch_id")
            for name, table in layout.items()
        }
        if from_start:
            store.commit(replace={LEDGER_TABLE: ledger, **store.stage_all(dfs)})
        else:
            store.commit(replace={LEDGER_TABLE: ledger}, append=store.stage_all(dfs))
    return store.read(LEDGER_TABLE)


def restore_in_chunks(
    files: DataFrame, store: TableStore, waves: int, layout: Layout = SOURCE_TABLES
) -> DataFrame:
    """Run ``restore_batches`` on up to ``waves`` batch ranges, committing each so a crash loses at most one."""
    if waves > 1:
        quantiles = [i / waves for i in range(1, waves)]
        for upper_bound in sorted(
            set(files.agg(F.percentile_approx("batch_id", quantiles)).first()[0] or [])
        ):
            restore_batches(
                files.filter(F.col("batch_id") <= upper_bound), store, layout
            )
            files = files.filter(F.col("batch_id") > upper_bound)
    return restore_batches(files, store, layout)


def get_batch_failures(ledger: DataFrame) -> DataFrame:
    """Return the table at which each failed batch stopped, with the reason."""
    return ledger.filter(F.col("status").isin(MISSING, FAILED)).select(
        *_RESTORE_UNIT_KEY, "status", "file_name", "reason"
    )


def _summarize_checks_by_key(checked: DataFrame) -> DataFrame:
    """Return the ``tuples`` count and ``fault``, if any, per restore unit and key. Invalid records have a null key."""
    validation_error = F.min(
        F.when(
            F.col("fault").isNotNull(),
            F.struct("file_name", F.col("fault").alias("reason")),
        )
    )
    duplicate_error = F.struct(
        F.max("file_name").alias("file_name"),
        F.lit(DUPLICATE_KEY_REASON).alias("reason"),
    )
    error = F.coalesce(validation_error, F.when(F.count("*") > 1, duplicate_error))
    return checked.groupBy(*_RESTORE_UNIT_KEY, "key").agg(
        F.count("*").alias("tuples"), error.alias("fault")
    )


def _build_ledger(unit_results: DataFrame, layout: Layout) -> DataFrame:
    """Build one ledger row per unit. A unit is missing if it has no ``tuples`` count, and fails on any ``fault``."""
    position = F.array_position(F.lit(list(layout)), F.col("source_table")).cast("int")
    failure = F.when(F.col("is_missing"), MISSING).when(
        F.col("fault").isNotNull(), FAILED
    )
    stop_pos = F.min(F.when(failure.isNotNull(), position)).over(
        Window.partitionBy("batch_id")
    )
    has_failed = F.col("status") == FAILED
    return (
        unit_results.groupBy(*_RESTORE_UNIT_KEY)
        .agg(
            total("tuples").alias("tuples"),
            (F.count("tuples") == 0).alias("is_missing"),
            F.min("fault").alias("fault"),
        )
        .withColumn(
            "status",
            F.when(position == stop_pos, failure)
            .when(position > stop_pos, SKIPPED)
            .otherwise(LOADED),
        )
        .select(
            *_RESTORE_UNIT_KEY,
            position.alias("position"),
            "status",
            F.when(F.col("status") == LOADED, F.col("tuples"))
            .otherwise(0)
            .alias("rows_loaded"),
            F.when(has_failed, F.col("fault.file_name")).alias("file_name"),
            F.when(has_failed, F.col("fault.reason"))
            .when(F.col("status") == MISSING, "no file")
            .alias("reason"),
        )
    )
