"""Mitigate data skew by distributing hot keys across tasks.

Hot keys are detected from a sample whose size depends on the number of shuffle partitions, not the data volume.
The sample only affects partitioning, never the results.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from creditloom.runtime.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

_MIN_SLICES = 64
_SAMPLED_ROWS_PER_SLICE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_SALT = "_salt"


class RangeBoundary(NamedTuple):
    """A sampled boundary row, serialized as JSON so that every type round-trips to Spark losslessly."""

    key: str
    position: str


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than one task's share of rows, and the range boundaries that split those rows evenly.

    An instance is falsy if there are no hot keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    schema: StructType
    cuts: tuple[RangeBoundary, ...]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> "HotKeys":
        """Split a sorted sample into equal slices and flag keys that span multiple boundaries as hot.

        ``df`` is counted and then sampled, so it should be materialized.
        """
        df = df.select(*keys, *order)
        num_slices = max(_MIN_SLICES, 2 * get_shuffle_partitions(df.sparkSession))
        fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / max(df.count(), 1))
        sample = F.sort_array(F.collect_list(F.struct(*df.columns)))
        quantiles = F.filter(
            sample, lambda _, index: (index + 1) % _SAMPLED_ROWS_PER_SLICE == 0
        )
        serialized_df = (
            df.sample(fraction, seed=0)
            .agg(quantiles.alias("cuts"))
            .select(F.inline("cuts"))
            .select(
                F.to_json(F.struct(*keys), _LOSSLESS_JSON_OPTIONS),
                F.to_json(F.struct(*df.columns), _LOSSLESS_JSON_OPTIONS),
            )
        )
        bounds = [RangeBoundary(*row) for row in serialized_df.collect()]
        key_counts = Counter(bound.key for bound in bounds)
        return cls(
            tuple(keys),
            tuple(order),
            df.schema,
            tuple(bound for bound in bounds if key_counts[bound.key] > 1),
        )

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def pieces(self) -> Column:
        """Return the number of tasks to split the row's key across, which is 1 unless the key is hot."""
        if not self.keys:
            return F.lit(len(self.cuts) + 1)
        key_counts = Counter(bound.key for bound in self.cuts)
        hot_keys = _constant_array(
            list(key_counts), StructType([self.schema[key] for key in self.keys])
        )
        splits_by_key = F.map_from_arrays(
            hot_keys, F.lit([count + 1 for count in key_counts.values()])
        )
        return F.coalesce(
            F.try_element_at(splits_by_key, F.struct(*self.keys)), F.lit(1)
        )

    def with_slice(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a slice ID: the number of boundaries at or before the row, or null if its key is not hot.

        The binary search is unrolled into one projection per step so that it stays eligible for codegen.
        """
        bounds = self._cut_positions()
        sort_key = self._position()
        slice_id = F.col(output_col)
        df = df.withColumn(output_col, F.when(self.pieces() > 1, 0))
        for power in reversed(range(len(self.cuts).bit_length())):
            next_id = slice_id + 2**power
            df = df.withColumn(
                output_col,
                F.when(F.get(bounds, next_id - 1) <= sort_key, next_id).otherwise(
                    slice_id
                ),
            )
        return df

    def is_on_cut(self, slice_col: str) -> Column:
        """Check whether the row's sort key equals the lower boundary of its slice."""
        return F.get(self._cut_positions(), F.col(slice_col) - 1).eqNullSafe(
            self._position()
        )

    def _position(self) -> Column:
        return F.struct(*self.keys, *self.order)

    def _cut_positions(self) -> Column:
        return _constant_array([bound.position for bound in self.cuts], self.schema)


def _constant_array(json_rows: Sequence[str], schema: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
    )


def join_parents(
    child_df: DataFrame,
    parent_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "left",
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join a possibly skewed child table to parent tables that have one or a few rows per join key.

    No salting is needed if Spark will broadcast every parent. Otherwise, hot-key rows are salted by
    their ``spread_by`` column and the matching parent rows are replicated once per salt. All parents
    share one salted shuffle, a plan in which adaptive query execution would not split a skewed partition.

    ``how`` can be any join type that drops unmatched parent rows. Pass ``hot_keys`` to avoid sampling
    ``child_df`` when a cheaper table has the same keys.
    """
    broadcast_threshold = get_broadcast_threshold(child_df.sparkSession)
    skewed_keys = None
    if any(
        estimate_size_bytes(parent_df) > broadcast_threshold for parent_df in parent_dfs
    ):
        skewed_keys = hot_keys() if hot_keys else HotKeys.find(child_df, keys)
    if skewed_keys:
        num_salts = skewed_keys.pieces()
        child_df = child_df.withColumn(
            _SALT, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
        )
        salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        parent_dfs = [parent_df.withColumn(_SALT, salts) for parent_df in parent_dfs]
        keys = [*keys, _SALT]
    for parent_df in parent_dfs:
        child_df = child_df.join(parent_df, list(keys), how)
    return child_df.drop(_SALT)
