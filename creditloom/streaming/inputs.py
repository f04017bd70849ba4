"""Streaming sources that read from a landing directory or replay a stored table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.runtime.scratch import Scratch
from creditloom.sources.book import LoanBook, table_path
from creditloom.sources.dump_files import with_dump_metadata
from creditloom.sources.schema import ALL_TABLES
from creditloom.sources.store import TableStore

REPLAY_BATCHES = 3


def read_landing_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files as they arrive under ``path``."""
    return (
        spark.readStream.schema(ALL_TABLES[table_name].schema)
        .options(**_build_read_options(files_per_batch))
        .parquet(path)
    )


def read_dump_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``.sql`` dump files as they arrive under ``path``, one row per file."""
    reader = spark.readStream.options(**_build_read_options(files_per_batch))
    return with_dump_metadata(reader.text(path, wholetext=True, pathGlobFilter="*.sql"))


def replay(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream columns of a stored table in roughly ``num_batches`` micro-batches to backfill a job.

    A plain Parquet table with enough files is read in place. Any other is first copied into ``num_batches`` partitions.
    """
    df = LoanBook.open(spark, source_dir)[table_name]
    path = table_path(source_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < num_batches or table_name in TableStore(spark, source_dir):
        path = f"{Scratch(spark, 'replay').location}/{table_name}"
        partition_id = F.pmod(
            F.xxhash64(ALL_TABLES[table_name].key), F.lit(num_batches)
        )
        df.select(*columns, partition_id.alias("part")).write.parquet(
            path, partitionBy="part"
        )
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_landing_stream(
        spark, path, table_name, math.ceil(num_files / num_batches)
    ).select(*columns)


def _build_read_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file source options, raising ``maxFileAge`` as Spark otherwise skips files a week older than the latest."""
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return (
        {**options, "maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else options
    )
