"""Load the warehouse from a source by full refresh or upsert."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    find_duplicate_keys,
)
from creditloom.operators.merge import ACTION, KEPT, UNCHANGED, with_upsert_actions
from creditloom.operators.sizing import join_sparse
from creditloom.plans.runs import Run
from creditloom.plans.warehouse import model
from creditloom.plans.warehouse.dimensions import (
    get_date_span,
    load_calendar,
    load_codes,
    load_locations,
    extend_span_to_calendar,
)
from creditloom.plans.warehouse.facts import (
    SurrogateKeyMap,
    find_fact_violations,
    fact_rows,
    find_row_violations,
)
from creditloom.plans.warehouse.model import FACTS, Fact
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.scratch import materialize
from creditloom.runtime.session import run_concurrently
from creditloom.sources.book import LoanBook
from creditloom.sources.ranges import RangePartitionedTable, Ranges
from creditloom.sources.store import TableFiles

JOB = "load_warehouse"

Steps = dict[str, Callable[[], DataFrame]]


class Mode(Enum):
    """Write mode for fact tables. Dimensions are append-only in both modes."""

    FULL = "full"
    UPSERT = "upsert"


@dataclass(frozen=True)
class LoadResult:
    """Output of a load, used for reporting. Omits steps skipped by a resumed run.

    ``offered`` holds the incoming members of the calendar, code and location dimensions.
    ``facts`` holds the published rows by fact name, including each row's ``action`` after an upsert.
    """

    offered: dict[str, DataFrame]
    facts: dict[str, DataFrame]


def load_warehouse(
    book: LoanBook,
    warehouse: Warehouse,
    mode: Mode = Mode.FULL,
    facts: Sequence[Fact] = FACTS,
    *,
    resume: bool = False,
) -> LoadResult:
    """Load the required dimensions, then write, validate and commit each fact table.

    A full load replaces the table. An upsert inserts new loans, updates existing ones and keeps those absent
    from the source. It reads only the range partitions covering the book's loans and rewrites only those
    that changed. Upserting a ``Fact.only`` projection leaves the other columns unchanged.

    Each fact is committed independently, and only after passing validation. A failed load is safe to
    retry; set ``resume`` to skip completed steps.
    """
    for fact in facts:
        _check_columns(warehouse, fact, mode)
    has_codes = any(fact.lookups or fact.has_location for fact in facts)
    side_tables = dict.fromkeys(name for fact in facts for name in fact.side_tables)
    book.require(["loan", *side_tables, *(["lookup_code"] if has_codes else [])])
    with Run(warehouse.store, JOB, resume=resume) as run:
        setup_tasks = {
            fact.name: partial(_get_load_ranges, book, warehouse, fact, mode)
            for fact in facts
        }
        setup_tasks["dimensions"] = lambda: _run_steps(
            run, warehouse, _build_dimension_steps(book, warehouse, facts)
        )
        setup_results = run_concurrently(warehouse.spark, setup_tasks)
        keys = SurrogateKeyMap(book.catalog, warehouse) if has_codes else None
        load_fact = _replace_fact if mode is Mode.FULL else _upsert_fact
        steps = {
            fact.name: partial(
                load_fact, book, warehouse, fact, keys, setup_results[fact.name]
            )
            for fact in facts
        }
        return LoadResult(
            setup_results["dimensions"], _run_steps(run, warehouse, steps)
        )


def _run_steps(run: Run, warehouse: Warehouse, steps: Steps) -> dict[str, DataFrame]:
    results = run_concurrently(
        warehouse.spark,
        {name: partial(run.step, name, step) for name, step in steps.items()},
    )
    return {name: df for name, df in results.items() if df is not None}


def _build_dimension_steps(
    book: LoanBook, warehouse: Warehouse, facts: Sequence[Fact]
) -> Steps:
    steps: Steps = {}
    if lookups := [lookup for fact in facts for lookup in fact.lookups]:
        steps[model.CODES_TABLE] = lambda: load_codes(warehouse, book.catalog, lookups)
    if date_columns := [column for fact in facts for column in fact.source_dates]:
        span_df = (
            extend_span_to_calendar(warehouse, get_date_span(book, date_columns))
            if book.is_partial
            else get_date_span(book, date_columns)
        )
        steps[model.CALENDAR_TABLE] = lambda: load_calendar(warehouse, span_df)
    if any(fact.has_location for fact in facts):
        steps[model.LOCATION_TABLE] = lambda: load_locations(warehouse, book)
    return steps


def _check_columns(warehouse: Warehouse, fact: Fact, mode: Mode) -> None:
    if fact.name not in warehouse.store:
        return
    stored_columns = set(warehouse.store.files(fact.name).schema.names)
    incoming_columns = set(fact.columns)
    if mode is Mode.FULL and stored_columns - incoming_columns:
        raise ConstraintViolation(
            f"a full load of {fact.name} would drop {', '.join(sorted(stored_columns - incoming_columns))}"
        )
    if mode is Mode.UPSERT and incoming_columns - stored_columns:
        raise ConstraintViolation(
            f"only a full load of {fact.name} can add {', '.join(sorted(incoming_columns - stored_columns))}"
        )


def _get_load_ranges(
    book: LoanBook, warehouse: Warehouse, fact: Fact, mode: Mode
) -> Ranges:
    table = RangePartitionedTable(fact.name, "loan_id")
    return (table.anew if mode is Mode.FULL else table.touched_by)(
        warehouse.store, book["loan"]
    )


def _replace_fact(
    book: LoanBook,
    warehouse: Warehouse,
    fact: Fact,
    keys: SurrogateKeyMap | None,
    ranges: Ranges,
) -> DataFrame:
    store = warehouse.store
    staged_files = ranges.replaced_by(fact_rows(book, fact, keys))
    staged_df = store.open(staged_files)
    enforce_constraints(find_fact_violations(staged_df, fact, warehouse))
    store.commit(replace={fact.name: staged_files})
    return staged_df


def _upsert_fact(
    book: LoanBook,
    warehouse: Warehouse,
    fact: Fact,
    keys: SurrogateKeyMap | None,
    ranges: Ranges,
) -> DataFrame:
    """Upsert a fact, validating only changes: stored rows are already validated and dimensions are append-only."""
    store = warehouse.store
    incoming_df = fact_rows(book, fact, keys)
    schema = store.files(fact.name).schema if fact.name in store else incoming_df.schema
    compared_df = with_upsert_actions(
        ranges.read(schema),
        incoming_df,
        "loan_id",
        partial(fact_rows, book, fact, keys),
    )
    changed_row = F.when(F.col(ACTION) != UNCHANGED, F.struct(*schema.names))
    actions_df = materialize(
        compared_df.select("loan_id", ACTION, changed_row.alias("change")), "offered"
    )
    changes_df = actions_df.filter(F.col(ACTION) != UNCHANGED).select("change.*")

    def validate_changes() -> None:
        stored_fact = replace(fact, columns=tuple(schema.names))
        enforce_constraints(
            [
                find_duplicate_keys(actions_df, fact.name, ["loan_id"]),
                *find_row_violations(changes_df, stored_fact, warehouse),
            ]
        )

    def stage_changes() -> TableFiles:
        return ranges.table.touched_by(store, changes_df).overlaid_by(
            changes_df, "loan_id"
        )

    def build_action_overrides() -> DataFrame:
        stored_only_df = (
            ranges.read(schema)
            .join(actions_df, "loan_id", "left_anti")
            .select("loan_id", F.lit(KEPT).alias(ACTION))
        )
        return materialize(
            actions_df.filter(F.col(ACTION) != UNCHANGED)
            .drop("change")
            .unionByName(stored_only_df),
            "actions",
        )

    results = run_concurrently(
        store.spark,
        {
            "check": validate_changes,
            "write": stage_changes,
            "exceptions": build_action_overrides,
        },
    )
    store.commit(replace={fact.name: results["write"]})
    return _with_merge_actions(results["write"], ranges, results["exceptions"])


def _with_merge_actions(
    published_files: TableFiles, ranges: Ranges, overrides_df: DataFrame
) -> DataFrame:
    """Add merge actions. Compared ranges default to ``UNCHANGED`` to limit shuffling; other ranges are ``KEPT``."""
    skipped_folders = set(ranges.published) - set(ranges.touched)
    merged_df, skipped_df = (
        ranges.store.open(replace(published_files, folders=tuple(sorted(folders))))
        for folders in (set(published_files.folders) - skipped_folders, skipped_folders)
    )
    labeled_df = join_sparse(merged_df, overrides_df, "loan_id", "left").fillna(
        {ACTION: UNCHANGED}
    )
    return labeled_df.unionByName(skipped_df.withColumn(ACTION, F.lit(KEPT)))
