"""Cross-column and cross-table business rules that key and type constraints cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import FULLY_PAID, has_status, is_lost
from creditloom.functions.dates import real_date
from creditloom.sources.book import LoanBook
from creditloom.sources.store import TableStore

_TABLES = (
    "loan_terms",
    "payment_status_snapshot",
    "settlement_case",
    "hardship_case",
    "application",
)


def get_business_rules() -> dict[str, Column]:
    """Return loan validation predicates by name. A rule evaluates to null and is skipped if an input is null."""
    decision_date = real_date("decision_date")
    return {
        "decided_after_application": decision_date >= real_date("application_date"),
        "paid_after_decision": real_date("last_pymnt_d") >= decision_date,
        "next_payment_after_last": real_date("next_pymnt_d")
        >= real_date("last_pymnt_d"),
        "settled_after_decision": real_date("settlement_date") >= decision_date,
        "hardship_ends_after_start": real_date("hardship_end_date")
        >= real_date("hardship_start_date"),
        "sub_grade_within_grade": F.col("grade_of_sub_grade") == F.col("grade_id"),
        "funded_within_request": F.col("funded_amount") <= F.col("requested_amount"),
        "investors_within_funded": F.col("funded_amount_inv") <= F.col("funded_amount"),
        "principal_within_funded": F.col("total_rec_prncp") + F.col("out_prncp")
        <= F.col("funded_amount"),
        "last_payment_not_negative": F.col("last_pymnt_amnt") >= 0,
        "repaid_loan_owes_nothing": F.when(
            has_status(FULLY_PAID), F.col("out_prncp") == 0
        ),
        "recovered_only_after_loss": F.when(F.col("recoveries") > 0, is_lost()),
    }


def summarize_rule_violations(book: LoanBook, rules: Mapping[str, Column]) -> DataFrame:
    """Return the ``checked`` and ``violations`` counts and the lowest violating loan ID for each rule."""
    summaries = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(name).alias("checked"),
            F.count_if(~F.col(name)).alias("violations"),
            F.min(F.when(~F.col(name), F.col("loan_id"))).alias("first_loan_id"),
        )
        for name in rules
    ]
    return (
        _evaluate_rules(book, rules)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )


def rule_violations(book: LoanBook, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per loan and violated rule."""
    rule_results = _evaluate_rules(book, rules).unpivot(
        "loan_id", list(rules), "rule", "holds"
    )
    return rule_results.filter(~F.col("holds")).drop("holds")


def check_rules(
    book: LoanBook, rules: Mapping[str, Column], store: TableStore
) -> DataFrame:
    """Publish the ``rule_violations`` table for data remediation and return the summary."""
    store.publish("rule_violations", rule_violations(book, rules))
    return summarize_rule_violations(book, rules)


def _evaluate_rules(book: LoanBook, rules: Mapping[str, Column]) -> DataFrame:
    loans = book.loans_with(*_TABLES, codes=["loan_status"])
    loans = book.catalog.attach(
        loans, "sub_grade", grade_of_sub_grade=F.col("grade_id")
    )
    return loans.select(
        "loan_id", *(predicate.alias(name) for name, predicate in rules.items())
    )
