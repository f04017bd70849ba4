"""Load all dumps together, keeping the first valid tuple per key and quarantining everything else."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import null_count, total
from creditloom.operators.merge import first_per_key, union_all
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch
from creditloom.sources import dumps
from creditloom.sources.constants import create_literal_df
from creditloom.sources.dumps import BROKEN_STATEMENT, DUMP_ORDER
from creditloom.sources.schema import SOURCE_TABLES, Layout, Table
from creditloom.sources.store import TableStore

QUARANTINE_TABLE = "quarantine"
DUPLICATE_KEY_REASON = "repeated key"

_COPIES = "copies"


def deduplicate_valid_rows(
    checked: DataFrame, table: Table, *aggregates: Column
) -> DataFrame:
    """Return the first valid row per key, cast to the table's schema, with its source file and position."""
    valid_rows = dumps.cast_to_schema(
        checked.filter(F.col("fault").isNull()), table, *DUMP_ORDER
    )
    return first_per_key(valid_rows, [table.key], DUMP_ORDER, *aggregates)


def load_with_quarantine(
    files: DataFrame, store: TableStore, layout: Layout = SOURCE_TABLES
) -> None:
    """Overwrite the layout's tables and the quarantine table in one commit.

    The dumps are parsed once. The quarantine table holds every malformed statement and every tuple that
    was not loaded, with its file, position and ``reason``.
    """
    with Scratch(store.spark, "dumps") as scratch:
        checked = scratch.keep(dumps.checked(files, layout), "source_table")
        row_count = F.count("*").alias(_COPIES)
        staged = store.stage_all(
            {
                name: deduplicate_valid_rows(checked, table, row_count)
                for name, table in layout.items()
            }
        )
        retained = scratch.keep(
            _get_retained_positions(
                {layout[name]: store.open(output) for name, output in staged.items()}
            )
        )
        tables = {name: output.without(_COPIES) for name, output in staged.items()}
        store.commit(
            replace={
                **tables,
                QUARANTINE_TABLE: store.stage(
                    QUARANTINE_TABLE, _refused(checked, retained)
                ),
            }
        )


def build_load_report(
    files: DataFrame, store: TableStore, layout: Layout = SOURCE_TABLES
) -> DataFrame:
    """Report per-table counts of files, malformed statements and tuple outcomes, based on the stored tables."""
    reason, kind = F.col("reason"), F.col("kind")
    category = F.when(reason == BROKEN_STATEMENT, "broken_statements").when(
        reason == DUPLICATE_KEY_REASON, "duplicates"
    )
    parts = [
        create_literal_df(
            store.spark, [(name,) for name in layout], "source_table string"
        ),
        dumps.filter_files_by_layout(files, layout)
        .select("source_table", "file_name", F.lit("files").alias("kind"))
        .distinct(),
        store.read(QUARANTINE_TABLE).select(
            "source_table", category.otherwise("rejected").alias("kind")
        ),
    ]
    for name, table in layout.items():
        loaded_rows = store.read(name).select(
            F.lit(name), F.lit("loaded"), null_count(table.columns)
        )
        parts.append(loaded_rows.toDF("source_table", "kind", "nulls"))
    outcomes = ["rejected", "duplicates", "loaded"]
    return (
        union_all(parts)
        .groupBy("source_table")
        .agg(
            *(
                F.count_if(kind == name).alias(name)
                for name in ("files", "broken_statements")
            ),
            F.count_if(kind.isin(outcomes)).alias("tuples"),
            *(F.count_if(kind == name).alias(name) for name in outcomes),
            total("nulls").alias("null_values"),
        )
    )


def _get_retained_positions(loaded_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the dump position of the retained tuple for each key that has multiple valid tuples."""
    return union_all(
        df.filter(F.col(_COPIES) > 1)
        .select(F.lit(table.name), table.key, F.struct(*DUMP_ORDER))
        .toDF("source_table", "key", "winner")
        for table, df in loaded_tables.items()
    )


def _refused(checked: DataFrame, retained_positions: DataFrame) -> DataFrame:
    with_position = checked.withColumn("position", F.struct(*DUMP_ORDER))
    reason = F.coalesce(
        "fault", F.when(F.col("position") != F.col("winner"), DUPLICATE_KEY_REASON)
    )
    return (
        join_parents(
            with_position,
            [retained_positions],
            ["source_table", "key"],
            spread_by="position",
        )
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("fault", "position", "winner")
    )
