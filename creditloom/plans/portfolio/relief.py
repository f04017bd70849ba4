"""Hardship plan and debt settlement reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import is_lost
from creditloom.functions.dates import real_date
from creditloom.functions.numbers import (
    MONEY_TYPE,
    mean,
    sum_money,
    zero_if_null,
    fraction_where,
)
from creditloom.sources.book import LoanBook, has_row


def summarize_hardship_outcomes(book: LoanBook) -> DataFrame:
    """Compare charge-off rates of loans with and without a hardship plan in the same grade."""
    loans = book.loans_with(
        "hardship_case",
        codes=["loan_status", "grade", "hardship_type", "hardship_status"],
    )
    peer_rate = F.max(F.when(F.isnull("had_relief"), F.col("chargeoff_rate"))).over(
        Window.partitionBy("grade_code")
    )
    return (
        loans.withColumn("had_relief", has_row("hardship_case"))
        .groupBy(
            "grade_code", "hardship_type_code", "hardship_status_code", "had_relief"
        )
        .agg(
            F.count("*").alias("cases"),
            sum_money("hardship_amount").alias("relief_amount"),
            mean("hardship_dpd").alias("avg_days_past_due"),
            fraction_where(is_lost()).alias("chargeoff_rate"),
        )
        .withColumn("peer_chargeoff_rate", peer_rate)
        .filter("had_relief")
        .drop("had_relief")
    )


def summarize_settlement_outcomes(book: LoanBook) -> DataFrame:
    """Aggregate settlements by year and status: amounts, days since the loan decision and post-hardship counts."""
    settlement_date = F.col("settled")
    return (
        book.loans_with("settlement_case", "hardship_case", codes=["settlement_status"])
        .withColumn("settled", real_date("settlement_date"))
        .filter(settlement_date.isNotNull())
        .groupBy(F.year(settlement_date).alias("year"), "settlement_status_code")
        .agg(
            F.count("*").alias("cases"),
            sum_money("settlement_amount").alias("settled_amount"),
            mean("settlement_percentage").alias("avg_percentage"),
            mean(F.datediff(settlement_date, real_date("decision_date"))).alias(
                "avg_days_to_settle"
            ),
            F.count_if(real_date("hardship_start_date") <= settlement_date).alias(
                "after_hardship"
            ),
        )
    )


def count_active_hardships(book: LoanBook) -> DataFrame:
    """Count active hardship cases by day and state.

    Cases are converted to start and end events, and a running sum over the events gives the open totals.
    Only those totals, not individual cases, are forward-filled across the days between events.
    """
    cases = (
        book.loans_with("hardship_case", "application_address", codes=["state"])
        .withColumns(
            {
                "start": real_date("hardship_start_date"),
                "end": real_date("hardship_end_date"),
            }
        )
        .filter(F.col("start") <= F.col("end"))
    )
    amount = zero_if_null("hardship_amount")
    is_start = F.col("edge") == 0
    daily_changes = (
        cases.select(
            "state_code",
            "hardship_amount",
            F.posexplode(F.array("start", "end")).alias("edge", "change_day"),
        )
        .groupBy("state_code", "change_day")
        .agg(
            F.count_if(is_start).alias("starts"),
            F.count_if(~is_start).alias("ends"),
            F.sum(F.when(is_start, amount).otherwise(-amount)).alias("net_amount"),
            F.sum(F.when(is_start, 0).otherwise(amount)).alias("ending_amount"),
        )
    )
    state_window = Window.partitionBy("state_code").orderBy("change_day")
    running_totals = daily_changes.withColumns(
        {
            "open_cases": F.sum(F.col("starts") - F.col("ends")).over(state_window),
            "open_amount": F.sum("net_amount").over(state_window),
            "gap": F.datediff(F.lead("change_day").over(state_window), "change_day"),
        }
    )
    last_offset = F.when(F.col("open_cases") > 0, F.col("gap") - 1).otherwise(0)

    def zero_unless_change_day(column: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(column)).otherwise(0)

    return running_totals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_offset))
    ).select(
        F.date_add("change_day", "offset").alias("day"),
        "state_code",
        (F.col("open_cases") + zero_unless_change_day("ends")).alias("active"),
        zero_unless_change_day("starts").alias("started"),
        zero_unless_change_day("ends").alias("ended"),
        (F.col("open_amount") + zero_unless_change_day("ending_amount"))
        .cast(MONEY_TYPE)
        .alias("relief_amount"),
    )
