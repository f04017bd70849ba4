"""Skew-resistant window calculations over groups of any size, up to a whole table.

A standard window processes each group in a single task. Here, hot groups are range-partitioned into
slices. The window is evaluated within each slice, and a second window over the per-slice aggregates
provides the values carried over from the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.merge import null_safe_join
from creditloom.operators.sizing import broadcast_if_small
from creditloom.operators.skew import HotKeys

_SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be evaluated per slice and then combined.

    ``from_neighbours`` applies the window function to ``value``. ``of_slice`` computes a slice's partial
    aggregate from its values and their sort keys. ``combine`` merges a row's slice-local result with
    the value carried over from the other slices.
    """

    value: Column
    from_neighbours: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowCalculation:
    """Compute the running sum of all preceding rows, or 0 for the first row."""
    return WindowCalculation(
        value,
        lambda values, window: zero_if_null(
            F.sum(values).over(window.rowsBetween(*_PRECEDING_ROWS))
        ),
        lambda values, _: F.sum(values),
        lambda local_sum, offset: local_sum + zero_if_null(offset),
    )


def max_before(value: Column) -> WindowCalculation:
    """Compute the running maximum of all preceding rows, or null for the first row."""
    return WindowCalculation(
        value,
        lambda values, window: F.max(values).over(window.rowsBetween(*_PRECEDING_ROWS)),
        lambda values, _: F.max(values),
        F.greatest,
    )


def previous_row(*columns: str) -> WindowCalculation:
    """Get the previous row's columns as a struct, or null for the first row."""
    return WindowCalculation(
        F.struct(*columns),
        lambda values, window: F.lag(values).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> WindowCalculation:
    """Get the next row's columns as a struct, or null for the last row."""
    return WindowCalculation(
        F.struct(*columns),
        lambda values, window: F.lead(values).over(window),
        F.min_by,
        F.coalesce,
    )


class OrderedGroups:
    """A window partitioned by ``keys`` (global if empty) and sorted ascending by ``order``, with no ties allowed.

    ``like`` is sampled for hot keys and should be a materialized table distributed like the rows to annotate.
    ``then_by`` appends sort columns that are too wide to sample, such as free text.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        like: DataFrame,
        then_by: Sequence[str] = (),
    ) -> None:
        self._keys = list(keys)
        self._order = [*order, *then_by]
        self._hot = HotKeys.find(like, keys, order)

    def annotate(self, df: DataFrame, **columns: WindowCalculation) -> DataFrame:
        """Add the window columns, retaining the slice ID column so that later calls avoid a shuffle."""
        if not self._hot:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    name: calc.from_neighbours(calc.value, window)
                    for name, calc in columns.items()
                }
            )
        if _SLICE not in df.columns:
            df = self._hot.with_slice(df, _SLICE)
        # Safe to broadcast: one row per hot-key slice, so the size depends on the boundary count, not the data volume.
        carryover_df = F.broadcast(self._inherited(df, columns))
        window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        partial_df = df.withColumns(
            {
                name: calc.from_neighbours(calc.value, window)
                for name, calc in columns.items()
            }
        )
        return (
            null_safe_join(partial_df, carryover_df, [*self._keys, _SLICE], "left")
            .withColumns(
                {
                    name: calc.combine(F.col(name), F.col(f"_inherited.{name}"))
                    for name, calc in columns.items()
                }
            )
            .drop("_inherited")
        )

    def _inherited(
        self, df: DataFrame, columns: dict[str, WindowCalculation]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        across_slices = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carryovers = [
            calc.from_neighbours(F.col(name), across_slices).alias(name)
            for name, calc in columns.items()
        ]
        return (
            df.filter(self._hot.pieces() > 1)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    calc.of_slice(calc.value, sort_key).alias(name)
                    for name, calc in columns.items()
                )
            )
            .select(*self._keys, _SLICE, F.struct(*carryovers).alias("_inherited"))
        )


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a materialized table."""
    numbered_df = OrderedGroups([], order, like=df).annotate(
        df, _before=sum_before(F.lit(1))
    )
    return numbered_df.select(*df.columns, (F.col("_before") + 1).alias(output_col))


def with_rank(df: DataFrame, value: Column, row_id: str, output_col: str) -> DataFrame:
    """Rank a materialized table by ascending value. Ties share a rank and may span any number of rows.

    Each range boundary, and each interval between boundaries, forms a bucket. A very frequent value always
    falls on a boundary. All rows in its bucket share a rank, so they can be salted across tasks by ``row_id``.
    """
    values_df = df.withColumn("_value", value)
    hot_keys = HotKeys.find(values_df, [], ["_value"])
    bucketed_df = hot_keys.with_slice(values_df, _SLICE).withColumn(
        "_is_past_cut", ~hot_keys.is_on_cut(_SLICE)
    )
    bucket_keys = [_SLICE, "_is_past_cut"]
    preceding_count = zero_if_null(
        F.sum("count").over(Window.orderBy(*bucket_keys).rowsBetween(*_PRECEDING_ROWS))
    )
    # Safe to broadcast: two rows per boundary, regardless of table size.
    offsets = F.broadcast(
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("_offset"))
    )
    salt = F.when(~F.col("_is_past_cut"), F.pmod(F.xxhash64(row_id), hot_keys.pieces()))
    ranked_df = bucketed_df.withColumn(
        "_rank", F.rank().over(Window.partitionBy(*bucket_keys, salt).orderBy("_value"))
    )
    rank = F.col("_offset") + F.col("_rank")
    return null_safe_join(ranked_df, offsets, bucket_keys, "left").select(
        *df.columns, rank.alias(output_col)
    )


def with_median(
    groups: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
) -> DataFrame:
    """Add each group's exact ``median_<value_col>``, averaging the two middle values for even-sized groups.

    Both tables should be materialized. ``count_col`` holds the group size in ``groups``, and the
    frequency of each distinct ``value_col`` value within its group in ``counts``.
    """
    cumulative_df = OrderedGroups(keys, [value_col], like=counts).annotate(
        counts, _before=sum_before(F.col(count_col))
    )
    ranges_df = cumulative_df.select(
        *keys,
        value_col,
        "_before",
        (F.col("_before") + F.col(count_col)).alias("_through"),
    )
    contains_midpoint = F.col(count_col).between(
        2 * F.col("_before"), 2 * F.col("_through")
    )
    middle_values_df = null_safe_join(
        ranges_df, broadcast_if_small(groups), keys, "inner"
    ).filter(contains_midpoint)
    return middle_values_df.groupBy(*groups.columns).agg(
        F.avg(value_col).alias(f"median_{value_col}")
    )
