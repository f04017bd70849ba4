"""Warehouse jobs that run from a source directory. Each builds the tables it needs in a new scratch warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.text import folded
from creditloom.plans.history.versions import UpdatedBook
from creditloom.plans.warehouse import audit, dimensions, reports
from creditloom.plans.warehouse.export import export_performance
from creditloom.plans.warehouse.load import Mode, load_warehouse
from creditloom.plans.warehouse.model import (
    FACTS,
    FLAT_LOOKUPS,
    MEMBER_NATURAL_KEY,
    ORIGINATIONS,
    PERFORMANCE,
    Fact,
)
from creditloom.plans.warehouse.star import Warehouse
from creditloom.plans.warehouse.titles import normalize_titles
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources.book import LoanBook
from creditloom.sources.catalog import Catalog


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension for the source's date range, padded by one year on each side."""
    warehouse = _create_empty_warehouse(spark)
    dimensions.load_calendar(
        warehouse, dimensions.get_date_span(LoanBook.open(spark, source_dir))
    )
    return warehouse.calendar()


def dim_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the members of the fourteen flat code dimensions, with the number of catalog ids mapped to each."""
    catalog = LoanBook.open(spark, source_dir).catalog
    warehouse = _create_empty_warehouse(spark)
    dimensions.load_codes(warehouse, catalog, FLAT_LOOKUPS)
    members = _with_source_id_counts(warehouse, catalog)
    return members.select(
        "lookup_name", "code", "emp_years", "source_ids", "surrogate_key"
    )


def dim_codes_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the flat code dimensions one catalog release at a time, with first-write-wins semantics."""
    catalog = LoanBook.open(spark, source_dir).catalog
    warehouse = _create_empty_warehouse(spark)
    for release in (
        catalog.entries(*FLAT_LOOKUPS)
        .agg(F.sort_array(F.collect_set("added_in")))
        .first()[0]
    ):
        dimensions.load_codes(
            warehouse,
            Catalog(catalog.rows.filter(F.col("added_in") <= release)),
            FLAT_LOOKUPS,
        )
    members = _with_source_id_counts(warehouse, catalog).withColumn(
        "ignored", F.col("source_ids") - 1
    )
    return members.select(
        "lookup_name", "code", "emp_years", "added_in", "ignored", "surrogate_key"
    )


def dim_sub_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sub-grade joined to its parent in the grade dimension."""
    warehouse = _create_empty_warehouse(spark)
    dimensions.load_codes(
        warehouse, LoanBook.open(spark, source_dir).catalog, ["sub_grade"]
    )
    joined_df = warehouse.dimension("sub_grade").join(
        warehouse.dimension("grade"), "grade_key"
    )
    return joined_df.select(
        "sub_grade_code", "grade_code", "sub_grade_key", "grade_key"
    )


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the location dimension after loading the same addresses twice; the load is idempotent."""
    book = LoanBook.open(spark, source_dir)
    warehouse = _create_empty_warehouse(spark)
    dimensions.load_locations(warehouse, book)
    dimensions.load_locations(warehouse, book)
    is_complete = F.col("state_code").isNotNull() & F.col("zip3").isNotNull()
    return warehouse.locations().select(
        "state_code", "zip3", is_complete.alias("is_complete"), "location_key"
    )


def dim_emp_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the job title dimension, deduplicated ignoring case and accents."""
    return normalize_titles(
        LoanBook.open(spark, source_dir)["employment"],
        _create_empty_warehouse(spark).store,
    )


def fact_originations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored originations fact with its surrogate keys resolved to codes."""
    warehouse = _create_loaded_warehouse(
        LoanBook.open(spark, source_dir), [ORIGINATIONS]
    )
    return warehouse.resolve(warehouse.fact(ORIGINATIONS))


def fact_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored performance fact with its surrogate keys resolved to codes."""
    warehouse = _create_loaded_warehouse(
        LoanBook.open(spark, source_dir), [PERFORMANCE]
    )
    return warehouse.resolve(warehouse.fact(PERFORMANCE))


def upsert_originations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the updated source into the originations fact and return each loan with its merge action."""
    return _run_fact_upsert(LoanBook.open(spark, source_dir), ORIGINATIONS)


def upsert_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the updated source into the performance fact and return each loan with its merge action."""
    return _run_fact_upsert(LoanBook.open(spark, source_dir), PERFORMANCE)


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts and control totals for all nineteen tables after an initial load."""
    return audit.compute_table_totals(
        _create_loaded_warehouse(LoanBook.open(spark, source_dir), FACTS)
    )


def warehouse_upsert_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the updated source into a loaded warehouse and summarize the changes per table."""
    warehouse, updated_book = _prepare_warehouse_and_updated_book(
        LoanBook.open(spark, source_dir), FACTS
    )
    snapshot_before = Warehouse.at(spark, warehouse.store.root)
    return audit.summarize_merge(
        snapshot_before, load_warehouse(updated_book, warehouse, Mode.UPSERT)
    )


def warehouse_delta_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts and control totals after upserting only the changed loans into a loaded warehouse."""
    warehouse, updated_book = _prepare_warehouse_and_updated_book(
        LoanBook.open(spark, source_dir), FACTS
    )
    load_warehouse(updated_book.changed_loans(), warehouse, Mode.UPSERT)
    return audit.compute_table_totals(warehouse)


def warehouse_full_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fact rows added, removed or changed by a full refresh from the updated source."""
    warehouse, updated_book = _prepare_warehouse_and_updated_book(
        LoanBook.open(spark, source_dir), FACTS
    )
    snapshot_before = Warehouse.at(spark, warehouse.store.root)
    load_warehouse(updated_book, warehouse, Mode.FULL)
    return audit.diff_facts(snapshot_before, warehouse)


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source and stored originations per grade, with differences broken down by reason."""
    book = LoanBook.open(spark, source_dir)
    return audit.reconcile(
        book,
        _create_loaded_warehouse(
            book, [ORIGINATIONS.only("grade_key", "funded_amount")]
        ),
    )


def load_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the audit table of loans that date validation drops or partially nulls out."""
    return _create_empty_warehouse(spark).store.publish(
        "load_exclusions", audit.find_excluded_loans(LoanBook.open(spark, source_dir))
    )


def star_yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average amount and rate per decision year from the originations fact and the date dimension."""
    mart_facts = [ORIGINATIONS.only("decision_date_id", "funded_amount", "int_rate")]
    return reports.compute_yearly_trend(
        _create_loaded_warehouse(LoanBook.open(spark, source_dir), mart_facts)
    )


def star_delinquency_by_purpose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the delinquency rate per purpose from both fact tables and their dimensions."""
    mart_facts = [ORIGINATIONS.only("purpose_key"), PERFORMANCE.only("loan_status_key")]
    return reports.compute_delinquency_by_purpose(
        _create_loaded_warehouse(LoanBook.open(spark, source_dir), mart_facts)
    )


def star_sql_term_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize lending and delinquency by term and employment length; leaves all nineteen tables as temp views."""
    warehouse = _create_loaded_warehouse(LoanBook.open(spark, source_dir), FACTS)
    warehouse.register_views()
    return reports.summarize_lending_by_term_and_tenure(warehouse)


def star_time_grade_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up lending by date hierarchy and grade, including all subtotals."""
    return reports.build_time_grade_rollup(LoanBook.open(spark, source_dir))


def star_geo_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the loan book by zip3, state and overall."""
    return reports.build_geo_rollup(LoanBook.open(spark, source_dir))


def star_boolean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the performance fact with boolean flags as delimited text and read it back."""
    warehouse = _create_loaded_warehouse(
        LoanBook.open(spark, source_dir), [PERFORMANCE]
    )
    return export_performance(warehouse, Scratch(spark, "export").location)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.at(spark, Scratch(spark, "warehouse").location)


def _create_loaded_warehouse(book: LoanBook, facts: Sequence[Fact]) -> Warehouse:
    warehouse = _create_empty_warehouse(book.spark)
    load_warehouse(book, warehouse, Mode.FULL, facts)
    return warehouse


def _prepare_warehouse_and_updated_book(
    book: LoanBook, facts: Sequence[Fact]
) -> tuple[Warehouse, LoanBook]:
    results = run_concurrently(
        book.spark,
        {
            "loaded": lambda: _create_loaded_warehouse(book, facts),
            "later": lambda: UpdatedBook(book),
        },
    )
    return results["loaded"], results["later"]


def _run_fact_upsert(book: LoanBook, fact: Fact) -> DataFrame:
    warehouse, updated_book = _prepare_warehouse_and_updated_book(book, [fact])
    return warehouse.resolve(
        load_warehouse(updated_book, warehouse, Mode.UPSERT, [fact]).facts[fact.name]
    )


def _with_source_id_counts(warehouse: Warehouse, catalog: Catalog) -> DataFrame:
    entries = catalog.entries(*FLAT_LOOKUPS).withColumn("folded_code", folded("code"))
    counts = entries.groupBy(*MEMBER_NATURAL_KEY).agg(F.count("*").alias("source_ids"))
    return warehouse.members(*FLAT_LOOKUPS).join(counts, list(MEMBER_NATURAL_KEY))
