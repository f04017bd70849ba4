"""Join and partitioning helpers that choose a strategy based on table size and support inputs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.runtime.session import estimate_size_bytes, get_max_partition_bytes

SMALL_TABLE_BYTES = 16 * 1024 * 1024
_ONE_TASK_BYTES = 1536 * 1024

# Maximum number of 64-bit words in a key bitmap. The false positive rate is 7% at ten million keys.
_BITMAP_WORDS = 2**21


def is_small(rows: DataFrame) -> bool:
    """Return whether the underlying files are small enough to broadcast to every executor."""
    return estimate_size_bytes(rows) <= SMALL_TABLE_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the size limit; otherwise Spark uses a shuffle join."""
    return F.broadcast(rows) if is_small(rows) else rows


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small lookup or dimension table to one partition so that grouping it avoids a shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def prefilter_by_keys(df: DataFrame, probe_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``probe_df`` to reduce the data shuffled by a later join.

    Small key sets are broadcast directly. Large ones are hashed into a bounded bitmap, which allows false positives.
    """
    keys_df = probe_df.select(key)
    if is_small(keys_df):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return df.join(*_build_key_bitmap(keys_df, key), "left_semi")


def join_sparse(df: DataFrame, sparse_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide rows (``left`` or ``left_anti``) to a materialized table containing a subset of their keys.

    If ``sparse_df`` is too large to broadcast, a key bitmap selects candidate matches. Only those are shuffled;
    a second scan passes the rest through. If there are more keys than bitmap bits, all rows are shuffled.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(
            "rows without a match must stay, so the join is left or left_anti"
        )
    if is_small(sparse_df) or sparse_df.count() > 64 * _BITMAP_WORDS:
        return df.join(broadcast_if_small(sparse_df), key, how)
    bitmap, might_match = _build_key_bitmap(sparse_df, key)
    joined_df = df.join(bitmap, might_match, "left_semi").join(sparse_df, key, how)
    return joined_df.unionByName(
        df.join(bitmap, might_match, "left_anti"), allowMissingColumns=True
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work, unless the scan is large enough to use them already."""
    return (
        rows
        if _scan_uses_all_cores(rows)
        else rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def repartition_if_mid_sized(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table by its unique key if it is too large for one task but too small for a fully parallel scan.

    Broadcast joins would otherwise all run in the few scan tasks. Any other join on the key
    reuses this shuffle.
    """
    is_mid_sized = estimate_size_bytes(
        rows
    ) > _ONE_TASK_BYTES and not _scan_uses_all_cores(rows)
    return rows.repartition(key) if is_mid_sized else rows


def _build_key_bitmap(rows: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of hashed keys and a join condition that tests whether a key's bit is set."""
    word_index = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return F.broadcast(bitmap), (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )


def _scan_uses_all_cores(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    return estimate_size_bytes(
        rows
    ) >= spark.sparkContext.defaultParallelism * get_max_partition_bytes(spark)
