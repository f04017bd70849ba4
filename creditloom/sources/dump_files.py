"""Discover SQL dump files and read them as rows of ``file_name``, ``batch_id``, ``source_table`` and ``sql_text``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.merge import union_all
from creditloom.operators.sizing import broadcast_if_small
from creditloom.runtime.files import FileSystem
from creditloom.runtime.scratch import Scratch, materialize
from creditloom.sources.book import table_path
from creditloom.sources.dumps import (
    STATEMENTS_BEFORE,
    TUPLES_BEFORE,
    starts_statement,
    extract_tuple_texts,
)
from creditloom.sources.normalized import NORMALIZED_TABLES
from creditloom.sources.schema import DUMP_FILE, SOURCE_TABLES
from creditloom.sources.store import TableStore

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
NORMALIZED_DUMP = "normalized_dump"

_TABLE_NAME_PATTERN = "|".join({**SOURCE_TABLES, **NORMALIZED_TABLES})
_BATCH_PATH_PATTERN = r"([0-9]+)/[^/]+\z"
_TABLE_PATH_PATTERN = rf"[/_]({_TABLE_NAME_PATTERN})(?:[.-][^/]*)?\.sql\z"
_PUBLISHED_PART_PATTERN = r"/write-[0-9a-f]{32}/part-"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FILE_COLUMNS = ["file_name", "batch_id", "source_table"]
_SPLIT_KEYS = ["file_name", "split"]


def read_dumps(
    spark: SparkSession,
    source_dir: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    packed_as: str = DUMP_FILE.name,
) -> DataFrame:
    """Read the ``packed_as`` table in ``source_dir``, falling back to a published export, then to ``.sql`` files.

    Files up to ``whole_file_bytes`` produce one row each. Larger files are read in parallel and produce one row
    per statement, with its statement and tuple offsets in the file. Both forms parse to the same result.
    """
    packed_path = table_path(source_dir, packed_as)
    if FileSystem(spark, source_dir).exists(packed_path):
        return spark.read.schema(DUMP_FILE.schema).parquet(packed_path)
    export_store = TableStore(spark, source_dir)
    input_dirs = [
        location
        for name in export_store.names
        for location in export_store.locations(name)
    ] or [source_dir]

    def texts(**options: bool | str) -> DataFrame:
        return spark.read.text(
            input_dirs, pathGlobFilter="*.sql", recursiveFileLookup=True, **options
        )

    is_large = F.col("_metadata.file_size") > whole_file_bytes
    small_files = with_dump_metadata(texts(wholetext=True).filter(~is_large))
    lines = texts(lineSep="\n").filter(is_large)
    return (
        small_files
        if lines.isEmpty()
        else union_all([small_files, _assemble_statements(lines)])
    )


def read_database_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the dumps of one fully normalized database as a single batch."""
    return as_single_batch(read_dumps(spark, source_dir, packed_as=NORMALIZED_DUMP))


def with_dump_metadata(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add metadata parsed from file paths of the form ``<anything><batch number>/[<prefix>_]<table>[.<part>].sql``.

    Part files in a published export take their table name from the enclosing table directory.
    """
    path = F.col("_metadata.file_path")
    normalized_path = F.regexp_replace(path, _PUBLISHED_PART_PATTERN, ".")
    batch_id = F.regexp_extract(normalized_path, _BATCH_PATH_PATTERN, 1).try_cast(
        "bigint"
    )
    return text_df.select(
        path.alias("file_name"),
        zero_if_null(batch_id).alias("batch_id"),
        F.regexp_extract(normalized_path, _TABLE_PATH_PATTERN, 1).alias("source_table"),
        F.ltrim("value", F.lit(_BYTE_ORDER_MARK)).alias("sql_text"),
        *extra_columns,
    )


def as_single_batch(files: DataFrame) -> DataFrame:
    """Assign all files to batch 0, for a single export that spans numbered directories."""
    return files.withColumn("batch_id", F.lit(0).cast("bigint"))


def _assemble_statements(lines: DataFrame) -> DataFrame:
    """Reassemble the lines of large files into one row per statement.

    Each file also gets an empty row so that files with no statements are still counted. Statements and
    tuples are first numbered within their input split, the part of a file read by one task.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("statement")
    sortable_line = F.struct("read_in", "line", "sql_text")
    with Scratch(lines.sparkSession, "lines") as scratch:
        split_start = F.col("_metadata.file_block_start").alias("split")
        line_id = F.monotonically_increasing_id().alias("line")
        lines = scratch.keep(
            with_dump_metadata(
                lines,
                split_start,
                line_id,
                starts_statement(F.col("value")).alias("opens"),
            )
        )
        splits = lines.groupBy(*_FILE_COLUMNS, "split").agg(
            F.min(F.when(F.col("opens"), F.col("line"))).alias("first_opening")
        )
        splits = materialize(splits, "splits")
        statements = materialize(
            _assign_statement_splits(lines, splits)
            .withColumn(
                "statement",
                F.count_if("opens").over(
                    Window.partitionBy(*_SPLIT_KEYS).orderBy("read_in", "line")
                ),
            )
            .groupBy(*_FILE_COLUMNS, "split", "statement")
            .agg(
                F.array_join(
                    F.sort_array(F.collect_list(sortable_line))["sql_text"], "\n"
                ).alias("sql_text")
            )
            .withColumn("tuples", F.size(extract_tuple_texts(F.col("sql_text"))))
            .withColumn("tuples_in_split", _sum_preceding("tuples", split_window)),
            "statements",
        )
    file_window = Window.partitionBy("file_name").orderBy("split")
    split_counts = statements.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("statements"), F.sum("tuples").alias("tuples")
    )
    offsets = split_counts.withColumns(
        {name: _sum_preceding(name, file_window) for name in ("statements", "tuples")}
    )
    statements_with_offsets = statements.drop("tuples").join(
        broadcast_if_small(materialize(offsets, "offsets")), _SPLIT_KEYS
    )
    offset_columns = {
        STATEMENTS_BEFORE: F.col("statements") + F.col("statement") - 1,
        TUPLES_BEFORE: F.col("tuples") + F.col("tuples_in_split"),
    }
    file_placeholders = splits.select(
        *_FILE_COLUMNS, F.lit("").alias("sql_text")
    ).distinct()
    return union_all(
        [
            statements_with_offsets.withColumns(offset_columns).select(
                *DUMP_FILE.columns, *offset_columns
            ),
            file_placeholders,
        ]
    )


def _assign_statement_splits(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each line to the input split in which its statement starts.

    Lines before a file's first statement contain no data and are dropped.
    """
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_start_split = F.max(
        F.when(F.col("first_opening").isNotNull(), F.col("split"))
    ).over(preceding_window)
    splits = splits.select(
        *_SPLIT_KEYS, "first_opening", previous_start_split.alias("continued")
    )
    target_split = F.when(
        F.col("line") >= F.col("first_opening"), F.col("split")
    ).otherwise(F.col("continued"))
    assigned_lines = lines.join(broadcast_if_small(splits), _SPLIT_KEYS).withColumns(
        {"read_in": F.col("split"), "split": target_split}
    )
    return assigned_lines.filter(F.col("split").isNotNull())


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return zero_if_null(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
