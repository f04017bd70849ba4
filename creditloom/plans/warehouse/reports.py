"""Trend and drill-down reports over the warehouse's loans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import is_late_or_lost
from creditloom.functions.dates import real_date
from creditloom.functions.numbers import mean, sum_money, ratio, fraction_where, total
from creditloom.functions.text import folded
from creditloom.operators.sizing import broadcast_if_small
from creditloom.plans.warehouse.facts import originated_loans
from creditloom.plans.warehouse.model import ORIGINATIONS, PERFORMANCE
from creditloom.plans.warehouse.star import Warehouse
from creditloom.sources.book import LoanBook

_TIME_LEVELS = ["all", "year", "quarter", "month"]


def compute_yearly_trend(warehouse: Warehouse) -> DataFrame:
    """Loans, average amount and average rate per decision year."""
    return (
        warehouse.fact(ORIGINATIONS)
        .join(_get_year_lookup(warehouse, "decision_date_id"), "decision_date_id")
        .groupBy("year")
        .agg(
            F.count("*").alias("loans"),
            mean("funded_amount").alias("avg_funded"),
            mean("int_rate").alias("avg_rate"),
        )
        .orderBy("year")
    )


def compute_delinquency_by_purpose(warehouse: Warehouse) -> DataFrame:
    """The share of late, defaulted or charged-off loans per purpose, worst first."""
    return (
        warehouse.fact(ORIGINATIONS)
        .join(warehouse.fact(PERFORMANCE), "loan_id", "left")
        .join(broadcast_if_small(warehouse.dimension("purpose")), "purpose_key")
        .join(
            broadcast_if_small(warehouse.dimension("loan_status")),
            "loan_status_key",
            "left",
        )
        .groupBy("purpose_code")
        .agg(
            F.count("*").alias("loans"),
            fraction_where(is_late_or_lost(F.col("folded_loan_status"))).alias(
                "delinquency_rate"
            ),
        )
        .orderBy(F.desc("delinquency_rate"), "purpose_code")
    )


def summarize_lending_by_term_and_tenure(warehouse: Warehouse) -> DataFrame:
    """Loans, money lent, average rate and delinquency per term and length of employment, asked in SQL."""
    return warehouse.sql("""
        SELECT term_months, original_text, years, count(*) AS loans, coalesce(sum(funded_amount), 0) AS funded,
               try_divide(double(sum(int_rate)), count(int_rate)) AS avg_rate,
               count_if(folded_loan_status IN ('charged off', 'default') OR folded_loan_status LIKE 'late%')
                   / count(*) AS delinquency_rate
        FROM {fact_originations}
        LEFT JOIN {fact_performance_snapshot} USING (loan_id)
        LEFT JOIN {dim_term} USING (term_key)
        LEFT JOIN {dim_employment_length} USING (employment_length_key)
        LEFT JOIN {dim_loan_status} USING (loan_status_key)
        GROUP BY term_months, original_text, years
        """)


def totals_by_year_and_purpose(warehouse: Warehouse) -> DataFrame:
    """Loans, money lent and repaid, and the number of complete locations, per application year and purpose."""
    complete_location = F.when(
        F.col("state_code").isNotNull() & F.col("zip3").isNotNull(),
        F.col("location_key"),
    )
    return (
        warehouse.fact(ORIGINATIONS)
        .join(warehouse.fact(PERFORMANCE), "loan_id", "left")
        .join(_get_year_lookup(warehouse, "application_date_id"), "application_date_id")
        .join(broadcast_if_small(warehouse.dimension("purpose")), "purpose_key", "left")
        .join(broadcast_if_small(warehouse.locations()), "location_key", "left")
        .groupBy("year", "purpose_code")
        .agg(
            F.count("*").alias("loans"),
            total("funded_amount").alias("funded"),
            sum_money("total_pymnt").alias("paid"),
            F.count_distinct(complete_location).alias("locations"),
        )
    )


def build_time_grade_rollup(book: LoanBook) -> DataFrame:
    """Lending by decision month, quarter, year and overall, per grade and for all grades.

    It counts borrowers, which the facts do not hold, so it reads the fact's loans from the source.
    A borrower counts in their first month of a period, which makes distinct counts add up like sums.
    So only totals per month and grade are repeated for the eight levels, and no row per loan or borrower.
    """
    loans = book.catalog.with_canonical_codes(
        originated_loans(book, "loan_terms"), "grade"
    )
    sums = {
        "loans": F.lit(1),
        "funded": F.col("funded_amount"),
        "rate_times_amount": F.col("int_rate") * F.col("funded_amount"),
        "priced_amount": F.when(F.col("int_rate").isNotNull(), F.col("funded_amount")),
    }
    monthly = (
        loans.filter(F.col("decision_date").isNotNull())
        .groupBy(
            "borrower_id",
            F.trunc(real_date("decision_date"), "month").alias("period"),
            "grade_code",
        )
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .repartition("borrower_id")
    )
    totals = (
        monthly.withColumns(
            {
                "new_in_grade": _first_occurrence_level("grade_code"),
                "new_overall": _first_occurrence_level(),
            }
        )
        .groupBy("period", "grade_code", "new_in_grade", "new_overall")
        .agg(
            F.count("borrower_id").alias("borrowers"),
            *(F.sum(name).alias(name) for name in sums)
        )
    )
    depth = F.col("depth")
    is_new = depth >= F.when(F.col("all_grades"), F.col("new_overall")).otherwise(
        F.col("new_in_grade")
    )
    at_every_level = (
        totals.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(len(_TIME_LEVELS) - 1)))
        )
        .withColumn("all_grades", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "year": F.when(depth >= 1, F.year("period")),
                "quarter": F.when(depth >= 2, F.quarter("period")),
                "month": F.when(depth >= 3, F.month("period")),
                "grade_code": F.when(~F.col("all_grades"), F.col("grade_code")),
            }
        )
    )
    group = ["year", "quarter", "month", "all_grades", "grade_code"]
    return at_every_level.groupBy(
        F.get(F.lit(_TIME_LEVELS), depth).alias("time_level"), *group
    ).agg(
        F.sum("loans").alias("loans"),
        F.sum(F.when(is_new, F.col("borrowers")).otherwise(0)).alias("borrowers"),
        total("funded").alias("funded"),
        ratio(F.sum("rate_times_amount"), F.sum("priced_amount")).alias(
            "weighted_rate"
        ),
    )


def build_geo_rollup(book: LoanBook) -> DataFrame:
    """Volume, outstanding principal and delinquency per zip3, state and overall, ranked among siblings."""
    loans = originated_loans(
        book, "loan_terms", "payment_status_snapshot", "application_address"
    )
    loans = book.catalog.with_canonical_codes(loans, "state", "zip3")
    loans = book.catalog.attach(
        loans, "loan_status", is_delinquent=is_late_or_lost(folded("code"))
    )
    areas = loans.groupBy("state_code", "zip3").agg(
        F.count("*").alias("loans"),
        F.sum("funded_amount").alias("funded"),
        F.sum("out_prncp").alias("outstanding"),
        F.count_if("is_delinquent").alias("delinquent"),
    )
    level = (
        F.when(F.grouping("zip3") == 0, "zip3")
        .when(F.grouping("state_code") == 0, "state")
        .otherwise("all")
    )
    figures = {
        "loans": total("loans"),
        "funded": total("funded"),
        "outstanding": sum_money("outstanding"),
        "delinquency_rate": ratio(F.sum("delinquent"), F.sum("loans")),
    }
    parent = F.when(F.col("level") == "zip3", F.col("state_code"))
    rank = F.rank().over(Window.partitionBy("level", parent).orderBy(F.desc("funded")))
    return (
        areas.rollup("state_code", "zip3")
        .agg(
            level.alias("level"),
            *(figure.alias(name) for name, figure in figures.items())
        )
        .select("level", "state_code", "zip3", *figures, rank.alias("funded_rank"))
    )


def _first_occurrence_level(*within: str) -> Column:
    """The coarsest of the time levels at which the row is its borrower's first in the period; else null."""
    previous = F.lag("period").over(
        Window.partitionBy("borrower_id", *within).orderBy("period")
    )
    return (
        F.when(previous.isNull(), 0)
        .when(F.year(previous) != F.year("period"), 1)
        .when(F.quarter(previous) != F.quarter("period"), 2)
        .when(previous != F.col("period"), 3)
    )


def _get_year_lookup(warehouse: Warehouse, key: str) -> DataFrame:
    years = warehouse.calendar().select(
        F.col("date_id").alias(key), F.col("year").cast("int")
    )
    return broadcast_if_small(years)
