"""Monthly reports on the update feed. A loan's *statement* for a UTC month is its latest update exported in that month.

Statements are selected by aggregation, so windows in this module process at most one row per loan and month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import CHARGED_OFF, FULLY_PAID
from creditloom.functions.dates import utc_month
from creditloom.functions.numbers import sum_money
from creditloom.operators.merge import last_per_key, union_all
from creditloom.sources.book import LoanBook
from creditloom.sources.schema import UPDATE_ORDER

HORIZON_MONTHS = (12, 36, 60)
FINAL_STATUSES = (CHARGED_OFF, FULLY_PAID)


def statements(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the latest update per loan and month, with ``is_deleted`` and the requested columns."""
    monthly_df = updates.select(
        "loan_id",
        utc_month("exported_at").alias("month"),
        *UPDATE_ORDER,
        "is_deleted",
        *columns,
    )
    return last_per_key(monthly_df, ["loan_id", "month"], UPDATE_ORDER).drop(
        *UPDATE_ORDER
    )


def get_month_end_portfolio(book: LoanBook) -> DataFrame:
    """Return the loan count and outstanding principal by status at the end of every month that has updates.

    Each loan version is valid for an interval of months. Versions are aggregated by interval before the
    totals are exploded by month, which avoids generating a row per loan and month.
    """
    value_columns = ["loan_status_id", "out_prncp"]
    baseline_df = book.loans_with("payment_status_snapshot").select(
        "loan_id", F.lit(False).alias("is_deleted"), *value_columns
    )
    versions = union_all(
        [
            statements(book["loan_update"], *value_columns).withColumnRenamed(
                "month", "since"
            ),
            baseline_df,
        ]
    )
    valid_to = F.lead("since").over(
        Window.partitionBy("loan_id").orderBy(F.asc_nulls_first("since"))
    )
    interval_totals = (
        book.catalog.with_codes(
            versions.withColumn("until", valid_to).filter(~F.col("is_deleted")),
            "loan_status",
        )
        .groupBy("loan_status_code", "since", "until")
        .agg(F.count("*").alias("loans"), F.sum("out_prncp").alias("outstanding"))
        .withColumn(
            "months",
            book["loan_update"].agg(F.collect_set(utc_month("exported_at"))).scalar(),
        )
    )

    def is_in_interval(month: Column) -> Column:
        return F.coalesce(month >= F.col("since"), F.lit(True)) & F.coalesce(
            month < F.col("until"), F.lit(True)
        )

    return (
        interval_totals.withColumn(
            "month", F.explode(F.filter("months", is_in_interval))
        )
        .groupBy("month", F.col("loan_status_code").alias("loan_status"))
        .agg(
            F.sum("loans").alias("loans"), sum_money("outstanding").alias("outstanding")
        )
    )


def get_status_transitions(book: LoanBook, *lag_columns: str) -> DataFrame:
    """Return one row per pair of a loan's statements in consecutive months where both statuses are non-null."""
    monthly_df = statements(book["loan_update"], "loan_status_id", *lag_columns).filter(
        ~F.col("is_deleted")
    )
    monthly_df = book.catalog.with_codes(monthly_df, "loan_status").filter(
        F.col("loan_status_code").isNotNull()
    )
    previous_statement = F.lag(F.struct("month", "loan_status_code", *lag_columns))
    return (
        monthly_df.withColumn(
            "earlier",
            previous_statement.over(Window.partitionBy("loan_id").orderBy("month")),
        )
        .filter(F.add_months("earlier.month", 1) == F.col("month"))
        .select(
            "month",
            F.col("earlier.loan_status_code").alias("from_status"),
            F.col("loan_status_code").alias("to_status"),
            *(f"earlier.{column}" for column in lag_columns),
        )
    )


def compute_roll_rates(book: LoanBook) -> DataFrame:
    """Compute the monthly share of loans in each ``from_status`` that transitioned to each ``to_status``."""
    grouped_transitions = get_status_transitions(book, "out_prncp").groupBy(
        "month", "from_status", "to_status"
    )
    transition_totals = grouped_transitions.agg(
        F.count("*").alias("moves"), sum_money("out_prncp").alias("balance")
    )
    from_status_total = F.sum("moves").over(Window.partitionBy("month", "from_status"))
    return transition_totals.withColumn("roll_rate", F.col("moves") / from_status_total)


def compute_chargeoff_probabilities(
    book: LoanBook, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute the cumulative charge-off probability at each horizon, per grade and status.

    Observed transitions define one Markov chain per grade. Its size is bounded by the number of catalog
    statuses, so each chain fits in one row and is evaluated with an array fold, one step per month.
    """
    transitions = book.catalog.with_codes(
        get_status_transitions(book, "grade_id"), "grade"
    )
    transition_counts = transitions.groupBy(
        "grade_code", "from_status", "to_status"
    ).agg(F.count("*").alias("moves"))
    is_outgoing = (F.col("status") == F.col("from_status")) & ~F.col("status").isin(
        *FINAL_STATUSES
    )
    transitions_by_status = (
        transition_counts.withColumn(
            "status", F.explode(F.array_distinct(F.array("from_status", "to_status")))
        )
        .groupBy("grade_code", "status")
        .agg(
            F.collect_list(F.when(is_outgoing, F.struct("to_status", "moves"))).alias(
                "exits"
            ),
            F.sum(F.when(is_outgoing, F.col("moves"))).alias("moves"),
        )
    )
    markov_chain = F.map_from_entries(
        F.collect_list(F.struct("status", F.struct("exits", "moves")))
    )

    def advance_one_month(probs: Column, _month: Column) -> Column:
        def add_weighted_prob(acc: Column, transition: Column) -> Column:
            return acc + transition["moves"] * probs[transition["to_status"]]

        def compute_next_prob(status: Column, row: Column) -> Column:
            """Return the updated probability. A status with no outgoing transitions keeps its current value."""
            return F.greatest(
                F.aggregate(row["exits"], F.lit(0.0), add_weighted_prob) / row["moves"],
                probs[status],
            )

        return F.transform_values("chain", compute_next_prob)

    initial_probs = F.transform_values(
        "chain", lambda status, _: (status == CHARGED_OFF).cast("double")
    )
    horizon_probs = F.aggregate(
        F.array_repeat(F.lit(0), "horizon_months"), initial_probs, advance_one_month
    )
    return (
        transitions_by_status.groupBy("grade_code")
        .agg(markov_chain.alias("chain"))
        .withColumn("horizon_months", F.explode(F.lit(list(horizons))))
        .select(
            "grade_code",
            "horizon_months",
            F.explode(horizon_probs).alias("loan_status", "chargeoff_chance"),
        )
        .select("grade_code", "loan_status", "horizon_months", "chargeoff_chance")
    )
