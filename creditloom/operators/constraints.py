"""Database-style constraint checks: unique, not-null and foreign key.

Each check returns its violations as ``(rule, value, row_count)`` rows, so any number of checks can
be unioned and evaluated in a single job.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.merge import union_all

_MAX_REPORTED_VIOLATIONS = 10


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint and are therefore not published."""


def find_duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Return key values that occur in more than one row, treating nulls as equal."""
    duplicates = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    rule = F.lit(f"{table}({', '.join(keys)}) is unique")
    return duplicates.select(
        rule.alias("rule"), F.to_json(F.struct(*keys)).alias("value"), "row_count"
    )


def find_null_violations(
    df: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Report required columns that contain nulls. Predicate pushdown skips Parquet files without nulls."""
    invalid_rows = df.filter(reduce(or_, map(F.isnull, columns)))
    null_counts = [
        F.struct(
            F.lit(f"{table}.{column} is required").alias("rule"),
            F.lit("null").alias("value"),
            F.count_if(F.isnull(column)).alias("row_count"),
        )
        for column in columns
    ]
    return (
        invalid_rows.agg(F.array(*null_counts).alias("counts"))
        .select(F.inline("counts"))
        .filter(F.col("row_count") > 0)
    )


def extract_foreign_keys(
    df: DataFrame, foreign_keys: Mapping[str, str], *passthrough_cols: Column | str
) -> DataFrame:
    """Return one ``(child_column, parent, value)`` row per non-null foreign key value."""
    return _resolve_column_names(
        _unpivot_with_column_index(df, foreign_keys, *passthrough_cols), foreign_keys
    )


def count_foreign_keys(df: DataFrame, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Return the distinct rows of ``extract_foreign_keys`` with their ``row_count``.

    Uses a single scan and groups only on numeric columns.
    """
    counts = (
        _unpivot_with_column_index(df, foreign_keys)
        .groupBy("_column", "value")
        .agg(F.count("*").alias("row_count"))
    )
    return _resolve_column_names(counts, foreign_keys)


def find_orphan_keys(
    df: DataFrame, table: str, foreign_keys: Mapping[str, str], parent_keys: DataFrame
) -> DataFrame:
    """Return foreign key values with no matching ``(parent, value)`` row in ``parent_keys``."""
    rule = F.format_string(f"{table}.%s refers to %s", "child_column", "parent")
    orphans = count_foreign_keys(df, foreign_keys).join(
        parent_keys, ["parent", "value"], "left_anti"
    )
    return orphans.select(
        rule.alias("rule"), F.col("value").cast("string"), "row_count"
    )


def enforce_constraints(checks: Iterable[DataFrame]) -> None:
    """Raise ``ConstraintViolation`` listing the first few violations if any check returns rows."""
    violations = (
        union_all(checks).orderBy("rule", "value").take(_MAX_REPORTED_VIOLATIONS)
    )
    if violations:
        raise ConstraintViolation(
            "; ".join(
                f"{row.rule}: {row.value} in {row.row_count} rows" for row in violations
            )
        )


def _unpivot_with_column_index(
    df: DataFrame, columns: Iterable[str], *passthrough_cols: Column | str
) -> DataFrame:
    values = F.posexplode(
        F.array(*(F.col(column).cast("bigint") for column in columns))
    ).alias("_column", "value")
    return df.select(*passthrough_cols, values).filter(F.col("value").isNotNull())


def _resolve_column_names(
    indexed_df: DataFrame, foreign_keys: Mapping[str, str]
) -> DataFrame:
    lookups = {
        "child_column": list(foreign_keys),
        "parent": list(foreign_keys.values()),
    }
    return indexed_df.withColumns(
        {column: F.get(F.lit(names), "_column") for column, names in lookups.items()}
    ).drop("_column")
