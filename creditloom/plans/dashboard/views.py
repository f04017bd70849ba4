"""Denormalized views of the source model for SQL users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.credit import term_months
from creditloom.operators.merge import union_all
from creditloom.sources.book import LoanBook, has_row

_LOAN_VIEW_COLUMNS = """
    loan_id application_id application_date loan_status_code grade_code sub_grade_code term_months
    requested_amount funded_amount int_rate last_pymnt_d next_pymnt_d out_prncp total_pymnt state_code zip3
""".split()


def loan_view(book: LoanBook) -> DataFrame:
    """Return the codes, amounts and location of each loan with a matching application. Dates are left unchanged."""
    loans = book.loans_with(
        "loan_terms",
        "payment_status_snapshot",
        "application",
        "application_address",
        codes=["loan_status", "grade", "sub_grade", "state", "zip3"],
    )
    loans = book.catalog.attach(
        loans.filter(has_row("application")),
        "term",
        term_months=term_months(F.col("code")),
    )
    return loans.select(*_LOAN_VIEW_COLUMNS)


def capacity_view(book: LoanBook) -> DataFrame:
    """Return monthly income net of the installment for each application and each of its loans, if any.

    Applications without loans are added with an anti join, because an outer join from applications to
    loans could not split a skewed partition where one application has a large share of all loans.
    """
    columns = ["application_id", "annual_inc", "dti"]
    matched_df = book.loans_with(
        "loan_terms", "application", "applicant_snapshot"
    ).filter(has_row("application"))
    unmatched_df = (
        book["application"]
        .join(
            book["loan"].select("application_id").distinct(),
            "application_id",
            "left_anti",
        )
        .join(book["applicant_snapshot"], "application_id", "left")
    )
    disposable_income = (F.col("annual_inc") / 12 - F.col("installment")).cast(
        "decimal(20,6)"
    )
    combined_df = union_all(
        [matched_df.select(*columns, "installment"), unmatched_df.select(*columns)]
    )
    return combined_df.withColumn("est_disposable_monthly", disposable_income)


VIEWS = {"vw_loan_fact": loan_view, "vw_borrower_capacity": capacity_view}


def register_view(book: LoanBook, view_name: str) -> DataFrame:
    """Register one of the ``VIEWS`` as a temporary view for ``spark.sql`` and return its DataFrame."""
    view_df = VIEWS[view_name](book)
    view_df.createOrReplaceTempView(view_name)
    return view_df
