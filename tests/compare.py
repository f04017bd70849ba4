"""Assertion helpers that compare Spark and DuckDB results by column names, types and rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.sources.dump_files import NORMALIZED_DUMP
from creditloom.sources.schema import ALL_TABLES


def run_duckdb(source_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*ALL_TABLES, NORMALIZED_DUMP):
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(
    result_df: DataFrame, source_dir: str | Path, query: str, *, ordered: bool = False
) -> None:
    assert_same_tables(
        result_df.toArrow(), run_duckdb(source_dir, query), ordered=ordered
    )


def assert_same_tables(
    actual: pa.Table, expected: pa.Table, *, ordered: bool = False
) -> None:
    assert _normalize_schema(actual) == _normalize_schema(expected), set(
        _normalize_schema(actual)
    ) ^ set(_normalize_schema(expected))
    assert_same_rows(to_rows(actual), to_rows(expected), ordered=ordered)


def assert_same_rows(
    actual: list[tuple] | DataFrame, expected: list[tuple], *, ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats to nine significant digits."""
    actual = to_rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    def to_sortable(value):
        if isinstance(value, list):
            return (1, [to_sortable(item) for item in value])
        return (0, 0) if value is None else (1, value)

    return tuple(to_sortable(value) for value in row)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
