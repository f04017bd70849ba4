"""Data profiling for stored tables: row counts, null counts and value ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditloom.functions.numbers import null_count, total
from creditloom.operators.merge import union_all
from creditloom.sources.book import LoanBook
from creditloom.sources.constants import create_literal_df
from creditloom.sources.schema import SOURCE_TABLES, Field
from creditloom.sources.store import TableStore


def compute_table_stats(store: TableStore) -> DataFrame:
    """Compute ``row_count`` and ``null_values`` for every published table in the store."""
    table_names = create_literal_df(
        store.spark, [(name,) for name in store.names], "table_name string"
    )
    tables = {name: store.read(name) for name in store.names}
    null_counts = [
        table.select(
            F.lit(name).alias("table_name"), null_count(table.columns).alias("nulls")
        )
        for name, table in tables.items()
    ]
    aggregations = [
        F.count("nulls").alias("row_count"),
        total("nulls").alias("null_values"),
    ]
    return (
        union_all([*null_counts, table_names]).groupBy("table_name").agg(*aggregations)
    )


def profile_columns(book: LoanBook) -> DataFrame:
    """Report the null count, range, and NOT NULL or length violations for each source column.

    Files enforce neither constraint, so tables that bypassed the dump loader may violate them. For string
    columns, the range is the min and max length. Each table is scanned once and only aggregates are shuffled.
    """
    return union_all(
        book[name]
        .selectExpr(
            f"array({', '.join(map(_build_profile_sql, table.fields))}) AS profiles"
        )
        .select(F.lit(name).alias("source_table"), F.inline("profiles"))
        for name, table in SOURCE_TABLES.items()
    )


def _build_profile_sql(field: Field) -> str:
    is_string = isinstance(field.type, StringType)
    measure = f"length({field.name})" if is_string else field.name
    nulls = f"count(*) - count({field.name})"
    length_violations = (
        f"count_if({measure} > {field.max_length})" if is_string else "0L"
    )
    return f"""struct(
        '{field.name}' AS column_name,
        count(*) AS row_count,
        {nulls} AS nulls,
        {nulls if field.required else "0L"} + {length_violations} AS violations,
        cast(min({measure}) AS decimal(38,2)) AS least,
        cast(max({measure}) AS decimal(38,2)) AS greatest
    )"""
