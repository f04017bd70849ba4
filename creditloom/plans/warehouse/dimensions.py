"""Append-only dimension loads. New members are inserted and existing rows are never updated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import date_id, real_date
from creditloom.functions.text import folded
from creditloom.operators.constraints import enforce_constraints, find_duplicate_keys
from creditloom.operators.merge import (
    first_per_key,
    union_all,
    filter_new_records,
    with_surrogate_keys,
)
from creditloom.operators.sizing import broadcast_if_small, coalesce_if_small
from creditloom.plans.warehouse import model
from creditloom.plans.warehouse.model import dimension_table
from creditloom.plans.warehouse.star import Warehouse
from creditloom.sources.book import LoanBook
from creditloom.sources.catalog import Catalog

CALENDAR_MARGIN_DAYS = 365
DEFAULT_CALENDAR = (date(2007, 1, 1), date(2030, 12, 31))


def dimension_table_column() -> Column:
    """Return an expression that maps ``lookup_name`` to its dimension table name."""
    lookups = list(model.CODE_LOOKUPS)
    table_by_lookup = F.map_from_arrays(
        F.lit(lookups), F.lit([dimension_table(lookup) for lookup in lookups])
    )
    return table_by_lookup[F.col("lookup_name")]


def load_codes(
    warehouse: Warehouse, catalog: Catalog, lookups: Sequence[str]
) -> DataFrame:
    """Load code dimensions, grades before sub-grades, and return all incoming members.

    Codes are deduplicated ignoring case and accents, keeping the spelling with the lowest id.
    """
    required_lookups = {*lookups, "grade"} if "sub_grade" in lookups else set(lookups)
    flat_lookups = [
        lookup for lookup in model.FLAT_LOOKUPS if lookup in required_lookups
    ]
    flat_entries_df = _entries(catalog, *flat_lookups).withColumn(
        "grade_key", F.lit(None).cast("int")
    )
    incoming_dfs = [_add_members(warehouse, flat_lookups, flat_entries_df)]
    if "sub_grade" in required_lookups:
        grades_df = warehouse.members("grade").select(
            "folded_code", F.col("surrogate_key").alias("grade_key")
        )
        grade_keys_df = (
            _entries(catalog, "grade")
            .join(broadcast_if_small(grades_df), "folded_code")
            .select(F.col("code_id").alias("grade_id"), "grade_key")
        )
        sub_grades_df = _entries(catalog, "sub_grade").join(
            catalog.near(grade_keys_df), "grade_id"
        )
        incoming_dfs.append(_add_members(warehouse, ["sub_grade"], sub_grades_df))
    return union_all(incoming_dfs)


def load_locations(warehouse: Warehouse, book: LoanBook) -> DataFrame:
    """Append new (state, zip3) pairs from the source addresses and return all incoming pairs.

    Matching is null-safe, so repeated loads do not duplicate a pair with a null state or zip3.
    """
    addresses_df = book.catalog.with_canonical_codes(
        book["application_address"], *model.LOCATION_LOOKUPS
    )
    incoming_df = (
        addresses_df.select("state_code", "zip3")
        .distinct()
        .withColumns(
            {"folded_state": folded("state_code"), "folded_zip3": folded("zip3")}
        )
    )
    stored_df = warehouse.locations()
    new_df = filter_new_records(incoming_df, stored_df, model.LOCATION_NATURAL_KEY)
    keyed_df = with_surrogate_keys(
        new_df, stored_df, model.LOCATION_KEY, order=model.LOCATION_NATURAL_KEY
    )
    _append(
        warehouse,
        [model.LOCATION_TABLE],
        stored_df,
        keyed_df,
        model.LOCATION_UNIQUE_KEYS,
    )
    return incoming_df


def load_calendar(warehouse: Warehouse, span_df: DataFrame) -> DataFrame:
    """Append missing dates for a ``get_date_span`` result plus its margin, and return all generated dates."""
    incoming_df = generate_calendar_days(span_df)
    stored_df = warehouse.calendar()
    _append(
        warehouse,
        [model.CALENDAR_TABLE],
        stored_df,
        filter_new_records(incoming_df, stored_df, ["date_id"]),
        model.CALENDAR_UNIQUE_KEYS,
    )
    return incoming_df


def get_date_span(
    book: LoanBook, columns: Sequence[str] = tuple(model.DATE_SOURCES.values())
) -> DataFrame:
    """Return one row with the ``earliest`` and ``latest`` valid dates in the source columns, or nulls if none exist."""
    date_dfs = [
        book[table].select(
            F.explode(
                F.array(*(real_date(column) for column in selected_columns))
            ).alias("day")
        )
        for table, date_columns in model.VALIDATED_DATE_COLUMNS.items()
        if (
            selected_columns := [column for column in date_columns if column in columns]
        )
    ]
    return union_all(date_dfs).agg(
        F.min("day").alias("earliest"), F.max("day").alias("latest")
    )


def extend_span_to_calendar(warehouse: Warehouse, span_df: DataFrame) -> DataFrame:
    """Extend an incremental load's date span to include the stored span, preventing gaps in the calendar."""
    stored_span_df = warehouse.calendar().agg(
        F.date_add(F.min("full_date"), CALENDAR_MARGIN_DAYS),
        F.date_sub(F.max("full_date"), CALENDAR_MARGIN_DAYS),
    )
    return span_df.union(stored_span_df).agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def generate_calendar_days(span_df: DataFrame) -> DataFrame:
    """Generate one row per day from a year before the span to a year after it, clamped to years 1 to 9999."""
    start_date = F.coalesce(
        F.date_sub("earliest", CALENDAR_MARGIN_DAYS), _date_literal(DEFAULT_CALENDAR[0])
    )
    end_date = F.coalesce(
        F.date_add("latest", CALENDAR_MARGIN_DAYS), _date_literal(DEFAULT_CALENDAR[1])
    )
    epoch_days = F.sequence(
        F.unix_date(F.greatest(start_date, _date_literal(date.min))),
        F.unix_date(F.least(end_date, _date_literal(date.max))),
    )
    day = F.date_from_unix_date("number")
    return span_df.select(F.explode(epoch_days).alias("number")).select(
        date_id(day).alias("date_id"),
        day.alias("full_date"),
        F.year(day).cast("smallint").alias("year"),
        F.quarter(day).cast("tinyint").alias("quarter"),
        F.format_string("Q%d", F.quarter(day)).alias("quarter_name"),
        F.month(day).cast("tinyint").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).cast("tinyint").alias("day"),
        F.dayofweek(day).cast("tinyint").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.weekofyear(day).cast("tinyint").alias("week_of_year"),
    )


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _entries(catalog: Catalog, *lookups: str) -> DataFrame:
    emp_years = F.when(F.col("lookup_name") == "emp_length", F.col("emp_years"))
    return catalog.entries(*lookups).withColumns(
        {"folded_code": folded("code"), "emp_years": emp_years}
    )


def _add_members(
    warehouse: Warehouse, lookups: Sequence[str], entries_df: DataFrame
) -> DataFrame:
    incoming_df = first_per_key(entries_df, model.MEMBER_NATURAL_KEY, ["code_id"])
    stored_df = coalesce_if_small(warehouse.members(*lookups))
    new_df = filter_new_records(incoming_df, stored_df, model.MEMBER_NATURAL_KEY)
    keyed_df = with_surrogate_keys(
        new_df, stored_df, "surrogate_key", order=["code_id"], scope=["lookup_name"]
    )
    tables = [dimension_table(lookup) for lookup in lookups]
    _append(warehouse, tables, stored_df, keyed_df, model.MEMBER_UNIQUE_KEYS)
    return incoming_df


def _append(
    warehouse: Warehouse,
    tables: Sequence[str],
    stored_df: DataFrame,
    new_df: DataFrame,
    unique_keys: Sequence[Sequence[str]],
) -> None:
    """Stage new rows for one or more tables in a single job, validate key uniqueness and commit."""
    store = warehouse.store
    label, target_table = (
        (tables[0], F.lit(tables[0]))
        if len(tables) == 1
        else (model.CODES_TABLE, dimension_table_column())
    )
    staged = store.stage_split(
        label,
        new_df.select(*stored_df.columns, target_table.alias("table")),
        "table",
        tables,
    )
    if any(files.folders for files in staged.values()):
        combined_df = coalesce_if_small(
            stored_df.unionByName(store.open_all(staged.values(), stored_df.schema))
        )
        enforce_constraints(
            find_duplicate_keys(combined_df, label, keys) for keys in unique_keys
        )
    store.commit(append=staged)
