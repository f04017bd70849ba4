"""Set-based implementations of row-level database writes: insert-ignore, upsert and auto-increment."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.sizing import join_sparse

ACTION = "action"
INSERTED, UPDATED, UNCHANGED, KEPT = ACTIONS = (
    "inserted",
    "updated",
    "unchanged",
    "kept",
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first full row per key, sorted by ``order``, with any additional per-key aggregates."""
    return _pick_per_key(df, keys, order, F.min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last full row per key, sorted by ``order``, with any additional per-key aggregates."""
    return _pick_per_key(df, keys, order, F.max_by, extra_aggs)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Select one row per key.

    Uses an aggregation instead of a window so each map task emits one candidate per key, even for hot keys.
    """
    value_cols = [column for column in df.columns if column not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_row"), *extra_aggs
    )
    original_cols = [
        column if column in keys else f"_row.{column}" for column in df.columns
    ]
    return aggregated.select(*original_cols, *aggregated.columns[len(keys) + 1 :])


def filter_new_records(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose keys are not already stored (insert-ignore), treating nulls as equal."""
    return null_safe_join(incoming, stored.select(*keys), keys, "left_anti")


def with_surrogate_keys(
    new_rows: DataFrame,
    stored: DataFrame,
    key: str,
    order: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Assign sequential surrogate keys to new rows, continuing from the maximum stored key in their ``scope``.

    Each scope is processed in a single task, which suits dimensions bounded by the code catalog. For
    dimensions that grow with the data, use ``ordered.with_row_number``.
    """
    max_keys = stored.groupBy(*scope).agg(
        F.coalesce(F.max(key), F.lit(0)).alias("_highest")
    )
    # The maximum stored key sorts first and seeds a running sum that each new row increments by one.
    is_new = F.col("_highest").isNull()
    running_window = (
        Window.partitionBy(*scope)
        .orderBy(is_new, *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    surrogate_key = F.sum(F.coalesce("_highest", F.lit(1))).over(running_window)
    return (
        union_all([new_rows, max_keys])
        .withColumn(key, surrogate_key.cast("int"))
        .filter(is_new)
        .drop("_highest")
    )


def join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Full outer join on ``key``, returning the ``stored`` and ``incoming`` structs and the upsert action per key."""
    values = F.struct(*(column for column in stored.columns if column != key))
    action = (
        F.when(F.col("stored").isNull(), INSERTED)
        .when(F.col("incoming").isNull(), KEPT)
        .when(F.col("stored").eqNullSafe(F.col("incoming")), UNCHANGED)
        .otherwise(UPDATED)
    )
    old = stored.select(key, values.alias("stored"))
    new = incoming.select(key, values.alias("incoming"))
    return old.join(new, key, "full").withColumn(ACTION, action)


def with_upsert_actions(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    join_incoming: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each incoming row with its post-upsert values and action.

    Incoming values overwrite stored ones, even when null. Columns missing from ``incoming`` keep their
    stored values. On the stored side, only a 64-bit hash of the overwritten columns is shuffled.

    ``join_incoming`` takes a DataFrame and returns the incoming rows left-joined to it on ``key``. Callers
    that build those rows with joins can add it to an existing join to avoid shuffling the final wide rows.
    """
    update_cols = [column for column in incoming.columns if column != key]
    digest = F.xxhash64(F.lit(0), *update_cols, *map(F.isnull, update_cols))
    stored_aliases = {
        column: f"_stored_{column}"
        for column in stored.columns
        if column not in incoming.columns
    }
    stored_lookup = (
        stored.withColumn("_digest", digest)
        .drop(*update_cols)
        .withColumnsRenamed(stored_aliases)
    )
    joined = (
        join_incoming(stored_lookup)
        if join_incoming
        else incoming.join(stored_lookup, key, "left")
    )
    output_cols = [
        F.col(stored_aliases.get(column, column)).alias(column)
        for column in stored.columns
    ]
    action = (
        F.when(F.isnull("_digest"), INSERTED)
        .when(F.col("_digest") == digest, UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined.select(*output_cols, action.alias(ACTION))


def drop_superseded_records(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return stored rows whose key is not in ``incoming``. Only potential matches are shuffled.

    ``incoming`` should be materialized because its keys are read more than once.
    """
    return join_sparse(stored, incoming.select(key), key, "left_anti").select(
        *stored.columns
    )


def upsert_records(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return all incoming rows, plus the stored rows whose key is not in ``incoming``."""
    return drop_superseded_records(stored, incoming, key).unionByName(incoming)


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge on ``key`` and return the full table with each row's action. No stored rows or columns are dropped."""
    unmatched = drop_superseded_records(stored, incoming, key).withColumn(
        ACTION, F.lit(KEPT)
    )
    return unmatched.unionByName(with_upsert_actions(stored, incoming, key))
