"""Validation of the typed source tables: foreign keys, code uniqueness and dates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import ZERO_DATE, real_date
from creditloom.functions.numbers import total
from creditloom.functions.text import folded
from creditloom.operators.constraints import extract_foreign_keys
from creditloom.operators.merge import union_all
from creditloom.sources.book import LoanBook, has_row
from creditloom.sources.schema import SOURCE_TABLES, id_column
from creditloom.sources.store import TableStore

ORPHANS_TABLE = "orphan_rows"
_FOREIGN_KEY = ["child_table", "child_column"]


class ChildTable(NamedTuple):
    """A table and its foreign key columns, mapped to lookup names (``lookups``) or parent tables (``entities``)."""

    table: str
    rows: DataFrame
    key: str
    lookups: dict[str, str]
    entities: dict[str, str]


def get_child_tables(book: LoanBook) -> list[ChildTable]:
    """Return all foreign keys in the source model, grouped by child table."""
    child_tables = [
        ChildTable(
            "lookup_code",
            book.catalog.entries("sub_grade"),
            "code_id",
            {"grade_id": "grade"},
            {},
        )
    ]
    for name, table in SOURCE_TABLES.items():
        parent = "application" if name == "loan" else table.parent
        lookups = {id_column(lookup): lookup for lookup in table.lookups}
        entities = {SOURCE_TABLES[parent].key: parent} if parent else {}
        child_tables.append(ChildTable(name, book[name], table.key, lookups, entities))
    return child_tables


def orphan_rows(book: LoanBook) -> DataFrame:
    """Return rows that reference a missing parent, along with the violated foreign key.

    Each parent's 1:1 child tables are checked in a single join, and all lookups in another.
    """
    code_references = union_all(
        extract_foreign_keys(
            df,
            lookups,
            F.lit(table).alias("child_table"),
            F.col(key).alias("child_key"),
        )
        for table, df, key, lookups, _ in get_child_tables(book)
        if lookups
    )
    catalog_keys = book.catalog.rows.select(
        F.col("lookup_name").alias("parent"), F.col("code_id").alias("value")
    )
    orphan_dfs = [
        code_references.join(
            book.catalog.near(catalog_keys), ["parent", "value"], "left_anti"
        )
    ]
    for parent in ("application", "loan"):
        child_keys = book.keys_of(
            *(name for name, table in SOURCE_TABLES.items() if table.parent == parent)
        )
        # Use a left join: Spark would rewrite an anti join as one join per child table.
        joined = child_keys.join(
            book.keys_of(parent).toDF("found_in", "key"), "key", "left"
        )
        orphan_dfs.append(
            _format_orphans(
                joined.filter(F.isnull("found_in")),
                F.col("source_table"),
                "key",
                parent,
                "key",
            )
        )
    orphan_loans = book.loans_with("application").filter(
        has_row("application").isNull()
    )
    return union_all(
        [
            *orphan_dfs,
            _format_orphans(
                orphan_loans, F.lit("loan"), "loan_id", "application", "application_id"
            ),
        ]
    )


def check_foreign_keys(book: LoanBook, store: TableStore) -> DataFrame:
    """Publish the orphan rows and return one summary row per foreign key."""
    orphans = store.publish(ORPHANS_TABLE, orphan_rows(book))
    orphan_counts = orphans.groupBy(*_FOREIGN_KEY, "value").agg(
        F.count("*").alias("orphans")
    )
    return (
        union_all([*map(_count_checked_keys, get_child_tables(book)), orphan_counts])
        .groupBy(*_FOREIGN_KEY)
        .agg(
            total("checked").alias("checked"),
            total("orphans").alias("orphan_rows"),
            F.count("value").alias("orphan_values"),
            F.min("value").alias("min_orphan"),
        )
    )


def find_code_collisions(book: LoanBook) -> DataFrame:
    """Find duplicate catalog codes and external application keys, ignoring case and accents."""
    values = union_all(
        df.toDF("scope", "id", "text")
        for df in (
            book.catalog.rows.select("lookup_name", "code_id", "code"),
            book["application"].select(
                F.lit("application"), "application_id", "external_application_key"
            ),
        )
    )
    value_counts = values.groupBy("scope", "text").agg(
        F.min("id").alias("id"), F.count("*").alias("uses")
    )
    return (
        value_counts.withColumn("folded", folded("text"))
        .groupBy("scope", "folded")
        .agg(
            F.min("id").alias("first_id"),
            F.min_by("text", "id").alias("spelling"),
            F.sum("uses").alias("row_count"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("row_count") > 1)
        .drop("folded")
    )


def profile_dates(book: LoanBook) -> DataFrame:
    """Report each date column's range, null and invalid counts, and rows passing strict or lenient validation."""

    def build_profile(column: str) -> Column:
        row_count = F.count("*")
        non_null_count = F.count(column)
        valid_count = F.count(f"real_{column}")
        return F.struct(
            F.lit(column).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_dates"),
            (non_null_count - valid_count).alias("bad_dates"),
            F.count_if(F.col(column) == ZERO_DATE).alias("zero_dates"),
            valid_count.alias("strict_kept"),
            (valid_count + row_count - non_null_count).alias("lenient_kept"),
            F.min(f"real_{column}").alias("min_date"),
            F.max(f"real_{column}").alias("max_date"),
        )

    return union_all(
        book[name]
        .withColumns({f"real_{column}": real_date(column) for column in table.dates})
        .agg(
            F.array(*(build_profile(column) for column in table.dates)).alias(
                "profiles"
            )
        )
        .select(F.lit(name).alias("source_table"), F.inline("profiles"))
        for name, table in SOURCE_TABLES.items()
        if table.dates
    )


def _count_checked_keys(referrer: ChildTable) -> DataFrame:
    counts = referrer.rows.agg(
        *(
            F.count(column).alias(column)
            for column in referrer.entities | referrer.lookups
        )
    )
    return counts.unpivot([], None, "child_column", "checked").withColumn(
        "child_table", F.lit(referrer.table)
    )


def _format_orphans(
    orphans: DataFrame,
    child_table: Column,
    child_key: str,
    parent: str,
    foreign_key: str,
) -> DataFrame:
    columns = [
        child_table,
        child_key,
        F.lit(SOURCE_TABLES[parent].key),
        F.lit(parent),
        foreign_key,
    ]
    return orphans.select(*columns).toDF(
        "child_table", "child_key", "child_column", "parent", "value"
    )
