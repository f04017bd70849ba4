"""Warehouse load audits: control totals, diffs, source reconciliation and excluded loans."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import is_invalid_date, is_valid_date
from creditloom.functions.numbers import sum_money, total
from creditloom.functions.text import folded
from creditloom.operators.constraints import enforce_constraints, find_duplicate_keys
from creditloom.operators.merge import (
    ACTION,
    ACTIONS,
    INSERTED,
    KEPT,
    UNCHANGED,
    UPDATED,
    join_stored_and_incoming,
    union_all,
)
from creditloom.plans.warehouse import model
from creditloom.plans.warehouse.dimensions import dimension_table_column
from creditloom.plans.warehouse.facts import find_fact_violations
from creditloom.plans.warehouse.load import LoadResult
from creditloom.plans.warehouse.model import FACTS, VALIDATED_DATE_COLUMNS, ORIGINATIONS
from creditloom.plans.warehouse.star import Warehouse
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook, has_row
from creditloom.sources.constants import create_literal_df

_FACT_TABLES = [fact.name for fact in FACTS]
_EXCLUSION_REASON_BY_TABLE = {
    "payment_status_snapshot": "payment",
    "settlement_case": "settlement",
    "hardship_case": "hardship",
}
_DROP_REASONS = ("bad_decision_date", "no_application", "bad_application_date")


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``row_count`` and, for fact tables, the ``control_total`` of the control column."""
    dfs = [_read_stored_members(warehouse).select("table_name")]
    dfs += [_select_control_amounts(warehouse.fact(fact), fact) for fact in FACTS]
    return _aggregate_by_table(union_all(dfs))


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return all unique, not-null and foreign key violations in the stored tables; empty if there are none.

    Loads validate their own output. Use this for a warehouse that was copied, restored or edited manually.
    """
    dimensions = [
        (
            model.CODES_TABLE,
            warehouse.members(*model.CODE_LOOKUPS),
            model.MEMBER_UNIQUE_KEYS,
        ),
        (model.CALENDAR_TABLE, warehouse.calendar(), model.CALENDAR_UNIQUE_KEYS),
        (model.LOCATION_TABLE, warehouse.locations(), model.LOCATION_UNIQUE_KEYS),
    ]
    violations = [
        find_duplicate_keys(df, name, keys)
        for name, df, unique_keys in dimensions
        for keys in unique_keys
    ]
    for fact in FACTS:
        violations += find_fact_violations(warehouse.fact(fact), fact, warehouse)
    return union_all(violations)


def summarize_merge(before: Warehouse, result: LoadResult) -> DataFrame:
    """Count the rows per table that an upsert inserted, updated, left unchanged or kept (absent from the source)."""
    incoming_df = _union_dimension_members(
        *(
            result.offered[name]
            for name in (model.CODES_TABLE, model.CALENDAR_TABLE, model.LOCATION_TABLE)
        )
    )
    stored_df = _read_stored_members(before)
    combined_df = union_all(
        [
            stored_df.withColumn("side", F.lit(KEPT)),
            incoming_df.withColumn("side", F.lit(INSERTED)),
        ]
    )
    action = F.when(F.count("*") > 1, UNCHANGED).otherwise(F.max("side"))
    dfs = [
        combined_df.groupBy("table_name", "member")
        .agg(action.alias(ACTION))
        .drop("member")
    ]
    dfs += [
        _select_control_amounts(result.facts[fact.name], fact, ACTION) for fact in FACTS
    ]
    return _aggregate_by_table(
        union_all(dfs),
        [F.count_if(F.col(ACTION) == name).alias(name) for name in ACTIONS],
    )


def diff_facts(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the loans whose fact rows were added, removed or changed between two warehouse versions."""
    change_type = (
        F.when(F.col(ACTION) == INSERTED, "added")
        .when(F.col(ACTION) == UPDATED, "changed")
        .otherwise("removed")
    )
    return union_all(
        join_stored_and_incoming(before.fact(fact), after.fact(fact), "loan_id")
        .filter(F.col(ACTION) != UNCHANGED)
        .select(
            F.lit(fact.name).alias("table_name"),
            "loan_id",
            change_type.alias("change"),
            F.col(f"stored.{fact.control_column}")
            .cast("decimal(16,2)")
            .alias("amount_before"),
            F.col(f"incoming.{fact.control_column}")
            .cast("decimal(16,2)")
            .alias("amount_after"),
        )
        for fact in FACTS
    )


def reconcile(book: LoanBook, warehouse: Warehouse) -> DataFrame:
    """Reconcile loan counts and funded amounts per grade between the source and the originations fact.

    A loan missing from the fact is counted under the first validation rule it fails. Raises
    ``ConstraintViolation`` if those exclusions do not account for the whole difference.
    """
    drop_reason = (
        F.when(is_invalid_date("decision_date"), "bad_decision_date")
        .when(has_row("application").isNull(), "no_application")
        .when(~is_valid_date("application_date"), "bad_application_date")
    )
    source_totals_df = (
        book.catalog.with_canonical_codes(
            book.loans_with("loan_terms", "application"), "grade"
        )
        .withColumn("reason", drop_reason)
        .groupBy("grade_code")
        .agg(
            F.count("*").alias("source_loans"),
            F.sum("funded_amount").alias("source_funded"),
            *(
                F.count_if(F.col("reason") == name).alias(name)
                for name in _DROP_REASONS
            ),
            F.sum(F.when(F.col("reason").isNotNull(), F.col("funded_amount"))).alias(
                "dropped_funded"
            ),
        )
    )
    fact_totals_df = warehouse.resolve(
        warehouse.fact(ORIGINATIONS)
        .groupBy("grade_key")
        .agg(
            F.count("*").alias("fact_loans"),
            F.sum("funded_amount").alias("fact_funded"),
        )
    )
    metrics = [
        "source_loans",
        "source_funded",
        "fact_loans",
        "fact_funded",
        *_DROP_REASONS,
        "dropped_funded",
    ]
    # Group by normalized code: the dimension keeps the first spelling loaded, which may differ from the current catalog.
    combined_df = union_all([source_totals_df, fact_totals_df]).withColumn(
        "grade", folded("grade_code")
    )
    totals = [total(metric).alias(metric) for metric in metrics]
    grade_totals_df = combined_df.groupBy("grade").agg(
        F.min("grade_code").alias("grade_code"), *totals
    )
    report_df = materialize(grade_totals_df.drop("grade"), "reconciliation")
    enforce_constraints([_find_reconciliation_violations(report_df)])
    return report_df


def find_excluded_loans(book: LoanBook) -> DataFrame:
    """Return loans dropped or partly nulled by date validation, once per reason, with the first invalid value."""
    loans_df = book["loan"]
    loan_applications_df = book.loans_with("application")
    reason = F.when(has_row("application"), "application").otherwise("no_application")
    is_excluded = has_row("application").isNull() | is_invalid_date("application_date")
    dfs = [
        _find_invalid_dates(loans_df, "loan", F.lit("decision")).filter(
            F.col("column_name").isNotNull()
        ),
        _find_invalid_dates(
            loan_applications_df.filter(is_excluded), "application", reason
        ),
    ]
    side_tables_df = union_all(
        _find_invalid_dates(book[table], table, F.lit(name))
        for table, name in _EXCLUSION_REASON_BY_TABLE.items()
    )
    dfs.append(
        side_tables_df.filter(F.col("column_name").isNotNull()).join(
            loans_df.select("loan_id"), "loan_id"
        )
    )
    return union_all(dfs)


def _find_invalid_dates(df: DataFrame, table: str, reason: Column) -> DataFrame:
    date_columns = VALIDATED_DATE_COLUMNS[table]
    return df.select(
        "loan_id",
        reason.alias("reason"),
        F.coalesce(
            *(F.when(is_invalid_date(column), column) for column in date_columns)
        ).alias("column_name"),
        F.coalesce(
            *(F.when(is_invalid_date(column), F.col(column)) for column in date_columns)
        ).alias("bad_value"),
    )


def _find_reconciliation_violations(report_df: DataFrame) -> DataFrame:
    accounted_loans = reduce(
        lambda acc, name: acc + F.col(name), _DROP_REASONS, F.col("fact_loans")
    )
    accounted_funded = F.col("fact_funded") + F.col("dropped_funded")
    is_mismatch = (F.col("source_loans") != accounted_loans) | (
        F.col("source_funded") != accounted_funded
    )
    return report_df.filter(is_mismatch).select(
        F.lit("fact_originations reconciles with its source").alias("rule"),
        F.to_json(F.struct(*report_df.columns)).alias("value"),
        F.abs(F.col("source_loans") - accounted_loans).alias("row_count"),
    )


def _read_stored_members(warehouse: Warehouse) -> DataFrame:
    return _union_dimension_members(
        warehouse.members(*model.CODE_LOOKUPS),
        warehouse.calendar(),
        warehouse.locations(),
    )


def _union_dimension_members(
    codes_df: DataFrame, calendar_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Union all dimensions as ``(table_name, member)``, where ``member`` is the row's natural key."""
    dfs = [
        codes_df.select(dimension_table_column(), F.array("folded_code")),
        calendar_df.select(
            F.lit(model.CALENDAR_TABLE), F.array(F.col("date_id").cast("string"))
        ),
        locations_df.select(
            F.lit(model.LOCATION_TABLE), F.array(*model.LOCATION_NATURAL_KEY)
        ),
    ]
    return union_all(df.toDF("table_name", "member") for df in dfs)


def _select_control_amounts(
    df: DataFrame, fact: model.Fact, *passthrough_columns: str
) -> DataFrame:
    amount = F.col(fact.control_column).cast("decimal(16,2)")
    return df.select(
        F.lit(fact.name).alias("table_name"),
        amount.alias("amount"),
        *passthrough_columns,
    )


def _aggregate_by_table(df: DataFrame, count_exprs: Sequence[Column] = ()) -> DataFrame:
    table_names = [(name,) for name in (*model.DIMENSION_TABLES, *_FACT_TABLES)]
    all_tables_df = create_literal_df(df.sparkSession, table_names, "table_name string")
    control_total = F.when(F.col("table_name").isin(_FACT_TABLES), sum_money("amount"))
    return (
        union_all([df.withColumn("is_row", F.lit(True)), all_tables_df])
        .groupBy("table_name")
        .agg(
            *count_exprs,
            F.count("is_row").alias("row_count"),
            control_total.alias("control_total"),
        )
    )
