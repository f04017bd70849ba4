"""Convert between the compact source layout that jobs read and the fully normalized 31-table layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import term_months
from creditloom.operators.merge import first_per_key, union_all
from creditloom.operators.skew import join_parents
from creditloom.plans.warehouse.titles import build_title_catalog, with_title_ids
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook, TableReader
from creditloom.sources.constants import create_literal_df, create_empty_df
from creditloom.sources.labels import DISPLAY_NAMES
from creditloom.sources.normalized import (
    BORROWER,
    CREDIT_HISTORY,
    EMP_TITLES,
    FINANCIALS,
    LISTING,
    LOOKUP_TABLES,
    NORMALIZED_TABLES,
    stored_code_column,
)
from creditloom.sources.schema import (
    APPLICANT_SNAPSHOT,
    BOOK_TABLES,
    EMPLOYMENT,
    LOOKUP_CODE,
    LOOKUPS,
    id_column,
)
from creditloom.sources.store import TableStore

_FIRST_RELEASE = 1


def consolidate_tables(
    spark: SparkSession, read: TableReader, labels: DataFrame | None = None
) -> LoanBook:
    """Return a loan book backed by the normalized tables.

    The normalized tables have no labels, so each code's ``display_name`` comes from the ``labels`` catalog, using
    the lowest ID if several entries match. Without a catalog, the built-in state and home ownership names are used.
    """

    def join_employment_titles() -> DataFrame:
        titles = read(EMP_TITLES.name)
        return join_parents(
            read(EMPLOYMENT.name),
            [titles],
            [EMP_TITLES.key],
            spread_by="application_id",
        )

    builders = {
        APPLICANT_SNAPSHOT.name: lambda: read(FINANCIALS.name).join(
            read(CREDIT_HISTORY.name), FINANCIALS.key, "full"
        ),
        EMPLOYMENT.name: join_employment_titles,
        LOOKUP_CODE.name: lambda: materialize(
            _catalog(read, _get_labels_by_code(spark, labels)), "catalog"
        ),
    }

    def read_compact_table(name: str) -> DataFrame:
        columns = BOOK_TABLES[name].columns
        return (builders[name]() if name in builders else read(name)).select(*columns)

    return LoanBook(spark, read_compact_table)


def consolidate(
    read: TableReader, store: TableStore, labels: DataFrame | None = None
) -> None:
    """Publish normalized tables in the compact layout in one commit, so downstream jobs can skip the joins."""
    book = consolidate_tables(store.spark, read, labels)
    store.commit(replace=store.stage_all({name: book[name] for name in BOOK_TABLES}))


def normalized(book: LoanBook) -> dict[str, DataFrame]:
    """Split the book into the 31 normalized tables.

    Job titles are deduplicated ignoring case and accents. Terms keep only their month count, which is null for
    non-numeric codes. Only IDs are available for borrowers and listings, so their other columns are null.
    """
    titles = materialize(build_title_catalog(book[EMPLOYMENT.name]), "titles")
    dfs = {
        EMP_TITLES.name: titles,
        EMPLOYMENT.name: with_title_ids(book[EMPLOYMENT.name], titles),
        FINANCIALS.name: book[APPLICANT_SNAPSHOT.name],
        CREDIT_HISTORY.name: book[APPLICANT_SNAPSHOT.name],
    }
    for table in (BORROWER, LISTING):
        dfs[table.name] = book["application"].select(table.key).dropna().distinct()
    for lookup, table in LOOKUP_TABLES.items():
        dfs[table.name] = (
            _entries(book, lookup)
            if lookup in LOOKUPS
            else create_empty_df(book.spark, table.schema)
        )
    dfs |= {name: book[name] for name in NORMALIZED_TABLES if name not in dfs}
    return {
        name: dfs[name].to(table.schema) for name, table in NORMALIZED_TABLES.items()
    }


def normalize(book: LoanBook, store: TableStore) -> None:
    """Publish the ``normalized`` tables in one commit."""
    store.commit(replace=store.stage_all(normalized(book)))


def _catalog(read: TableReader, labels: DataFrame) -> DataFrame:
    entries = union_all(
        read(LOOKUP_TABLES[lookup].name)
        .withColumnsRenamed(
            {
                table_col: catalog_col
                for catalog_col, table_col in _get_lookup_column_mapping(lookup).items()
            }
        )
        .withColumns(
            {"lookup_name": F.lit(lookup), "code": F.col("code").cast("string")}
        )
        for lookup in LOOKUPS
    )
    return entries.join(labels, ["lookup_name", "code"], "left").withColumn(
        "added_in", F.lit(_FIRST_RELEASE)
    )


def _get_labels_by_code(spark: SparkSession, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        defaults = [
            (lookup, code, name)
            for lookup, names in DISPLAY_NAMES.items()
            for code, name in names.items()
        ]
        return create_literal_df(
            spark, defaults, "lookup_name string, code string, display_name string"
        )
    display_names = labels.select("lookup_name", "code", "code_id", "display_name")
    return first_per_key(display_names, ["lookup_name", "code"], ["code_id"]).drop(
        "code_id"
    )


def _entries(book: LoanBook, lookup: str) -> DataFrame:
    entries = book.catalog.entries(lookup)
    if lookup == "term":
        entries = entries.withColumn("code", term_months(F.col("code")))
    return entries.select(
        *(
            F.col(name).alias(alias)
            for name, alias in _get_lookup_column_mapping(lookup).items()
        )
    )


def _get_lookup_column_mapping(lookup: str) -> dict[str, str]:
    """Map catalog column names to the corresponding columns of the normalized lookup table."""
    extra_columns = {
        "emp_length": {"emp_years": "years"},
        "sub_grade": {"grade_id": "grade_id"},
    }
    return {
        "code_id": id_column(lookup),
        "code": stored_code_column(lookup),
        **extra_columns.get(lookup, {}),
    }
