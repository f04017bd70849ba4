"""Lenient ingestion: coerce invalid values to null and keep their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import real_date
from creditloom.functions.numbers import null_count
from creditloom.operators.merge import first_per_key
from creditloom.runtime.scratch import materialize
from creditloom.sources import dumps
from creditloom.sources.book import LoanBook, TableReader
from creditloom.sources.dumps import DUMP_ORDER
from creditloom.sources.schema import SOURCE_TABLES, Layout, Table, build_layout


def read_coerced_rows(files: DataFrame, table: Table) -> DataFrame:
    """Read a table's complete tuples as typed rows with parsed dates and a count of values ``coerced`` to null."""
    raw_count_expr = "size(array_compact(raw_fields)) AS given"
    df = dumps.cast_to_schema(
        dumps.coerced(files, build_layout(table)), table, *DUMP_ORDER, raw_count_expr
    )
    df = df.withColumns({column: real_date(column) for column in table.dates})
    non_null_count = len(table.columns) - null_count(table.columns)
    return df.select(
        *DUMP_ORDER, *table.columns, (F.col("given") - non_null_count).alias("coerced")
    )


def build_coerced_table_reader(
    files: DataFrame, layout: Layout = SOURCE_TABLES
) -> TableReader:
    """Build a table reader over the dumps that keeps the first complete tuple, in dump order, per non-null key."""
    keyed_rows = dumps.coerced(files, layout).filter(F.col("key").isNotNull())
    dedup_keys = ["source_table", "key"]
    deduplicated = first_per_key(
        keyed_rows.select(*dedup_keys, *DUMP_ORDER, "fields"), dedup_keys, DUMP_ORDER
    )
    materialized = materialize(
        deduplicated.select("source_table", "fields"), "coerced", "source_table"
    )
    return lambda name: dumps.cast_to_schema(materialized, layout[name])


def read_coerced_book(files: DataFrame, lookup_code: DataFrame) -> LoanBook:
    """Return a book of the tables from ``build_coerced_table_reader`` and the catalog their IDs reference."""
    return LoanBook(files.sparkSession, build_coerced_table_reader(files)).replace(
        {"lookup_code": lookup_code}
    )
