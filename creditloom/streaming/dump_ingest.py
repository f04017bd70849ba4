"""Streaming ingestion of dump files into typed source tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.operators.merge import first_per_key, filter_new_records
from creditloom.plans.ingest.quarantine import QUARANTINE_TABLE
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources import dumps
from creditloom.sources.book import LoanBook
from creditloom.sources.dumps import DUMP_ORDER
from creditloom.sources.ranges import RangePartitionedTable
from creditloom.sources.schema import SOURCE_TABLES, Table
from creditloom.sources.store import TableFiles
from creditloom.streaming.job import StreamJob

TABLES = {
    name: RangePartitionedTable(name, table.key)
    for name, table in SOURCE_TABLES.items()
}
REFUSED = RangePartitionedTable(QUARANTINE_TABLE, "xxhash64(file_name)")

_POSITION_COLUMNS = (*DUMP_ORDER, "statement_no")


class DumpIngest(StreamJob):
    """Keep the first valid record per key in dump order, regardless of file arrival order.

    Invalid records and malformed statements are deduplicated and quarantined in the ``REFUSED`` table.
    """

    def relevant(self, df: DataFrame) -> DataFrame:
        return dumps.filter_files_by_layout(df)

    def changes(self, batch_df: DataFrame, scratch: Scratch) -> dict[str, TableFiles]:
        validated_df = scratch.keep(dumps.checked(batch_df), "source_table")
        writes = {
            name: partial(self._merged, validated_df, table)
            for name, table in SOURCE_TABLES.items()
        }
        return run_concurrently(
            self.store.spark,
            {**writes, REFUSED.name: partial(self._refused, validated_df)},
        )

    def result(self, table_name: str = "employment") -> DataFrame:
        """Return one of the nine source tables, including each row's source file name."""
        schema = StructType(list(SOURCE_TABLES[table_name].schema)).add(
            "file_name", "string"
        )
        return TABLES[table_name].read(self.store, schema)

    def book(self, lookup_code: DataFrame) -> LoanBook:
        """Return the current tables as a ``LoanBook`` for warehouse loads and reports."""
        tables = {name: self.result(name) for name in SOURCE_TABLES}
        return LoanBook.of(self.store.spark, {**tables, "lookup_code": lookup_code})

    def _merged(self, validated_df: DataFrame, table: Table) -> TableFiles:
        valid_df = dumps.cast_to_schema(
            validated_df.filter(F.col("fault").isNull()), table, *DUMP_ORDER
        )
        partitions = TABLES[table.name].touched_by(self.store, valid_df)
        return partitions.replaced_by(
            first_per_key(
                partitions.read(valid_df.schema).unionByName(valid_df),
                [table.key],
                DUMP_ORDER,
            )
        )

    def _refused(self, validated_df: DataFrame) -> TableFiles:
        rejected_df = validated_df.filter(F.col("fault").isNotNull()).withColumnRenamed(
            "fault", "reason"
        )
        partitions = REFUSED.touched_by(self.store, rejected_df)
        return partitions.extended_by(
            filter_new_records(
                rejected_df.dropDuplicates(list(_POSITION_COLUMNS)),
                partitions.read(rejected_df.schema),
                _POSITION_COLUMNS,
            )
        )
