"""Build fact rows from the source tables and validate them before publishing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import (
    date_id,
    is_valid_date,
    all_dates_valid_or_missing,
)
from creditloom.functions.text import folded
from creditloom.operators.constraints import (
    find_orphan_keys,
    find_null_violations,
    find_duplicate_keys,
)
from creditloom.operators.merge import null_safe_join, union_all
from creditloom.operators.sizing import broadcast_if_small
from creditloom.plans.warehouse import model
from creditloom.plans.warehouse.dimensions import dimension_table_column
from creditloom.plans.warehouse.model import VALIDATED_DATE_COLUMNS, Fact, key_column
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook
from creditloom.sources.catalog import Catalog
from creditloom.sources.schema import SOURCE_TABLES


def has_no_invalid_dates(table: str) -> Column:
    """Return a predicate that is true when each date the warehouse loads from a row is valid or missing."""
    return all_dates_valid_or_missing(*VALIDATED_DATE_COLUMNS[table])


def nullify_invalid_joined_rows(loans: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Treat a joined side-table row with an invalid date as missing: null its columns and keep the loan."""
    side_tables = [
        SOURCE_TABLES[name]
        for name in tables
        if name in VALIDATED_DATE_COLUMNS and SOURCE_TABLES[name].parent
    ]
    validity_flags = {
        f"_keep_{table.name}": has_no_invalid_dates(table.name) for table in side_tables
    }
    cleaned_columns = {
        name: F.expr(f"if(_keep_{table.name}, {name}, NULL)")
        for table in side_tables
        for name in table.columns[1:]
    }
    return (
        loans.withColumns(validity_flags)
        .withColumns(cleaned_columns)
        .drop(*validity_flags)
    )


def decided_loans(
    book: LoanBook, *tables: str, beside: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return loans for the performance fact, excluding invalid decision dates and nulling invalid side-table rows."""
    return nullify_invalid_joined_rows(
        book.loans_with(*tables, beside=beside).filter(has_no_invalid_dates("loan")),
        tables,
    )


def originated_loans(
    book: LoanBook, *tables: str, beside: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return loans for the originations fact: decided loans that have an application with a valid date."""
    loans = decided_loans(book, *dict.fromkeys(("application", *tables)), beside=beside)
    return loans.filter(is_valid_date("application_date"))


class SurrogateKeyMap:
    """Mapping from source ids to the warehouse's surrogate keys.

    Catalog codes are matched to the dimensions once. Loans then join on source ids, which avoids
    normalizing or comparing codes for each loan.
    """

    def __init__(self, catalog: Catalog, warehouse: Warehouse) -> None:
        entries_df = catalog.rows.select(
            "lookup_name", "code_id", folded("code").alias("folded_code")
        )
        members_df = warehouse.members(*model.CODE_LOOKUPS).select(
            *model.MEMBER_NATURAL_KEY, "surrogate_key"
        )
        keyed_df = entries_df.join(
            broadcast_if_small(members_df), list(model.MEMBER_NATURAL_KEY), "left"
        )
        self._entries = Catalog(materialize(keyed_df, "keys"))
        self._locations = warehouse.locations().select(
            *model.LOCATION_NATURAL_KEY, model.LOCATION_KEY
        )

    def attach(self, loans: DataFrame, fact: Fact) -> DataFrame:
        """Add the fact's surrogate keys. A null or unknown id maps to a null key."""
        for lookup in fact.lookups:
            loans = self._entries.attach(
                loans, lookup, **{key_column(lookup): F.col("surrogate_key")}
            )
        if fact.has_location:
            for lookup, column in zip(
                model.LOCATION_LOOKUPS, model.LOCATION_NATURAL_KEY, strict=True
            ):
                loans = self._entries.attach(
                    loans, lookup, **{column: F.col("folded_code")}
                )
            loans = null_safe_join(
                loans,
                broadcast_if_small(self._locations),
                model.LOCATION_NATURAL_KEY,
                "left",
            )
        return loans


def fact_rows(
    book: LoanBook, fact: Fact, keys: SurrogateKeyMap | None, *beside: DataFrame
) -> DataFrame:
    """Build fact rows from the source, appending each loan's columns from the ``beside`` DataFrames.

    ``keys`` may be None if the fact has no surrogate keys.
    """
    select_loans = originated_loans if fact.needs_application else decided_loans
    passthrough_columns = [
        column for df in beside for column in df.columns if column != "loan_id"
    ]
    return build_fact_rows(
        select_loans(book, *fact.side_tables, beside=beside),
        fact,
        keys,
        passthrough_columns,
    )


def build_fact_rows(
    loans: DataFrame,
    fact: Fact,
    keys: SurrogateKeyMap | None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Map validated, joined source rows to the fact's columns."""
    keyed_df = keys.attach(loans, fact) if keys else loans
    columns = [
        (
            date_id(model.DATE_SOURCES[column]).alias(column)
            if column in model.DATE_SOURCES
            else column
        )
        for column in fact.columns
    ]
    return keyed_df.select(*columns, *passthrough_columns)


def find_fact_violations(
    df: DataFrame, fact: Fact, warehouse: Warehouse
) -> list[DataFrame]:
    """Return the fact's primary key, not-null and foreign key violations."""
    return [
        find_duplicate_keys(df, fact.name, ["loan_id"]),
        *find_row_violations(df, fact, warehouse),
    ]


def find_row_violations(
    df: DataFrame, fact: Fact, warehouse: Warehouse
) -> list[DataFrame]:
    """Return violations of the row-level constraints: not-null and foreign key."""
    violations = [find_null_violations(df, fact.name, fact.required_columns)]
    if fact.foreign_keys:
        key_dfs = [
            warehouse.members(*fact.lookups).select(
                dimension_table_column(), "surrogate_key"
            ),
            warehouse.calendar().select(F.lit(model.CALENDAR_TABLE), "date_id"),
            warehouse.locations().select(
                F.lit(model.LOCATION_TABLE), model.LOCATION_KEY
            ),
        ]
        dimension_keys_df = union_all(
            key_df.toDF("parent", "value") for key_df in key_dfs
        )
        violations.append(
            find_orphan_keys(df, fact.name, fact.foreign_keys, dimension_keys_df)
        )
    return violations
