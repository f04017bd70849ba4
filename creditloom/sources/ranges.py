"""Tables range-partitioned by key into plain folders, so an update reads and writes only the affected ranges.

Each folder is named after its range's inclusive lower bound, as in ``from_key=1200``. A range starts at every
key whose hash is a multiple of the target range size. Ranges therefore split automatically as keys are added,
regardless of key density, and the folder names are the only partition metadata needed.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.operators.merge import drop_superseded_records, upsert_records
from creditloom.sources.store import TableFiles, TableStore

KEYS_PER_RANGE_CONFIG_KEY = "spark.creditloom.keysPerRange"
DEFAULT_KEYS_PER_RANGE = 1_000_000
MAX_FOLDERS_PER_RANGE = 16
MAX_FILES_PER_RANGE = 64

_RANGE_START_COLUMN = "from_key"
_MIN_KEY = -(2**63)


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table name and the SQL expression for its partition key, which must be a non-null integer."""

    name: str
    key: str

    def read(self, store: TableStore, schema: StructType) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if it has not been published yet."""
        return store.read_all([self.name], schema)

    def touched_by(self, store: TableStore, keys_df: DataFrame) -> "Ranges":
        """Return the published ranges covering the keys in ``keys_df``, without opening any of the table's files."""
        return self._ranges(
            store, store.files(self.name).folders if self.name in store else (), keys_df
        )

    def anew(self, store: TableStore, keys_df: DataFrame) -> "Ranges":
        """Return empty ranges covering the keys in ``keys_df``, for a full table overwrite."""
        return self._ranges(store, (), keys_df)

    def _ranges(
        self, store: TableStore, folders: Sequence[str], keys_df: DataFrame
    ) -> "Ranges":
        start_by_folder = _parse_range_starts(folders)
        existing_starts = sorted({_MIN_KEY, *start_by_folder.values()})
        keys_per_range = int(
            store.spark.conf.get(KEYS_PER_RANGE_CONFIG_KEY, str(DEFAULT_KEYS_PER_RANGE))
        )
        key = F.expr(self.key).cast("bigint")
        boundary_key = F.when(F.pmod(F.xxhash64(key), keys_per_range) == 0, key)
        affected_starts, boundary_keys = map(
            set,
            keys_df.agg(
                F.collect_set(_find_range_start(key, existing_starts)),
                F.collect_set(boundary_key),
            ).first(),
        )
        starts_to_split = {
            existing_starts[bisect_right(existing_starts, start) - 1]
            for start in boundary_keys.difference(existing_starts)
        }
        fragmented_starts = {
            start
            for start, count in Counter(start_by_folder.values()).items()
            if count >= MAX_FOLDERS_PER_RANGE
        }
        starts_to_rewrite = affected_starts & (starts_to_split | fragmented_starts)
        return Ranges(
            self,
            store,
            starts=sorted(affected_starts | boundary_keys) or [_MIN_KEY],
            touched=tuple(
                folder
                for folder in folders
                if start_by_folder[folder] in affected_starts
            ),
            untidy=tuple(
                folder
                for folder in folders
                if start_by_folder[folder] in starts_to_rewrite
            ),
            published=tuple(folders),
        )


@dataclass(frozen=True)
class Ranges:
    """A subset of a table's range partitions. Every row written through it must have a key within these ranges.

    ``published`` lists all of the table's folders, and ``touched`` those in these ranges. ``untidy`` lists the
    touched folders whose range is about to be split or needs compaction because it has too many folders.
    """

    table: RangePartitionedTable
    store: TableStore
    starts: Sequence[int]
    touched: tuple[str, ...]
    untidy: tuple[str, ...]
    published: tuple[str, ...]

    def read(self, schema: StructType) -> DataFrame:
        """Read the rows currently stored in these ranges."""
        return self.store.open(TableFiles(self.touched, schema))

    def replaced_by(self, df: DataFrame) -> TableFiles:
        """Stage an overwrite of these ranges, and return the whole table's files for the caller to commit."""
        return self._exchanged(self.touched, df)

    def extended_by(self, df: DataFrame) -> TableFiles:
        """Like ``replaced_by``, but append the rows. Only the ``untidy`` folders are rewritten."""
        return self._exchanged(
            self.untidy,
            self.store.open(TableFiles(self.untidy, df.schema)).unionByName(df),
        )

    def overlaid_by(self, updates_df: DataFrame, key: str) -> TableFiles:
        """Like ``replaced_by``, but upsert the materialized ``updates_df`` by ``key``.

        Unchanged rows are already partitioned by range, so they are copied without a shuffle. Only ranges
        that have ``untidy`` folders or too many files are reshuffled.
        """
        file_counts = Counter(
            basename(dirname(file))
            for file in self.read(updates_df.schema).inputFiles()
        )
        compact_folders = {
            folder
            for folder in self.touched
            if file_counts[basename(folder)] < MAX_FILES_PER_RANGE
        } - set(self.untidy)
        compact_df, to_rebalance_df = (
            self.store.open(TableFiles(tuple(sorted(folders)), updates_df.schema))
            for folders in (compact_folders, set(self.touched) - compact_folders)
        )
        return self._exchanged(
            self.touched,
            upsert_records(to_rebalance_df, updates_df, key),
            drop_superseded_records(compact_df, updates_df, key),
        )

    def _exchanged(
        self,
        old_folders: Sequence[str],
        df: DataFrame,
        prepartitioned_df: DataFrame | None = None,
    ) -> TableFiles:
        range_start = _find_range_start(
            F.expr(self.table.key).cast("bigint"), self.starts
        )
        output_df = df.withColumn(_RANGE_START_COLUMN, range_start)
        if len(self.starts) > 1 or prepartitioned_df is not None:
            # Rebalance to write few files per range while still spreading a hot key's range across tasks.
            output_df = output_df.hint("rebalance", _RANGE_START_COLUMN)
        if prepartitioned_df is not None:
            output_df = output_df.unionByName(
                prepartitioned_df.withColumn(_RANGE_START_COLUMN, range_start)
            )
        staged_files = self.store.stage_split(
            self.table.name, output_df, _RANGE_START_COLUMN, map(str, self.starts)
        )
        new_folders = [
            folder for files in staged_files.values() for folder in files.folders
        ]
        return TableFiles(
            (*sorted(set(self.published).difference(old_folders)), *new_folders),
            df.schema,
        )


def _parse_range_starts(folders: Sequence[str]) -> dict[str, int]:
    """Map each folder to its range start. A table written without range partitioning counts as a single range."""
    partition_values = {
        folder: folder.partition(f"/{_RANGE_START_COLUMN}=")[2] for folder in folders
    }
    is_partitioned = all(partition_values.values())
    return {
        folder: int(value) if is_partitioned else _MIN_KEY
        for folder, value in partition_values.items()
    }


def _find_range_start(key: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the largest value less than or equal to ``key``."""
    if len(starts) == 1:
        return F.lit(starts[0]).cast("bigint")
    starts_array = F.from_json(F.lit(json.dumps(list(starts))), "array<bigint>")
    steps = F.lit([2**power for power in reversed(range(len(starts).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(F.get(starts_array, index + step) <= key, index + step).otherwise(
            index
        )

    return F.get(starts_array, F.aggregate(steps, F.lit(0), advance_index))
