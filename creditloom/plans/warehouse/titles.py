"""The job title catalog, the only dimension that grows with data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import folded
from creditloom.operators.ordered import with_row_number
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import materialize
from creditloom.sources.store import TableStore

TITLES_TABLE = "dim_emp_title"
NORMALIZED_EMPLOYMENT = "employment_normalized"


def build_title_catalog(employment: DataFrame) -> DataFrame:
    """Deduplicate titles ignoring case and accents, keeping the spelling from each title's first application.

    Ids are consecutive and ordered by first application id.
    """
    titles = (
        employment.filter(F.col("emp_title").isNotNull())
        .groupBy("emp_title")
        .agg(F.min("application_id").alias("first_use"), F.count("*").alias("uses"))
        .withColumn("folded_title", folded("emp_title"))
        .groupBy("folded_title")
        .agg(
            F.min_by("emp_title", "first_use").alias("emp_title"),
            F.min("first_use").alias("first_application_id"),
            F.sum("uses").alias("applications"),
            F.count("*").alias("spellings"),
        )
    )
    return with_row_number(
        materialize(titles, "titles"), ["first_application_id"], "emp_title_id"
    )


def with_title_ids(employment: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace each title in ``employment`` with its id from a stored ``build_title_catalog`` result."""
    return join_parents(
        employment.withColumn("folded_title", folded("emp_title")),
        [catalog.select("folded_title", "emp_title_id")],
        ["folded_title"],
        spread_by="application_id",
    ).select(
        *(
            "emp_title_id" if column == "emp_title" else column
            for column in employment.columns
        )
    )


def normalize_titles(employment: DataFrame, store: TableStore) -> DataFrame:
    """Publish the title catalog and the normalized ``employment`` table in one commit; return the catalog."""
    staged_catalog = store.stage(TITLES_TABLE, build_title_catalog(employment))
    staged_employment = store.stage(
        NORMALIZED_EMPLOYMENT, with_title_ids(employment, store.open(staged_catalog))
    )
    store.commit(
        replace={TITLES_TABLE: staged_catalog, NORMALIZED_EMPLOYMENT: staged_employment}
    )
    return store.read(TITLES_TABLE).select(
        "emp_title_id", "emp_title", "first_application_id", "applications", "spellings"
    )
