"""Borrower analytics across applications. A placeholder borrower may heavily skew ``borrower_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import is_risky
from creditloom.functions.dates import real_date
from creditloom.functions.numbers import sum_money, zero_if_null, ratio, total
from creditloom.functions.text import folded
from creditloom.operators.components import connected_components
from creditloom.operators.merge import union_all
from creditloom.operators.ordered import OrderedGroups, sum_before, with_rank
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import materialize
from creditloom.sources.book import LoanBook


def exposure(book: LoanBook) -> DataFrame:
    """Aggregate applications, loans and debt per borrower, ranked by outstanding principal."""
    loan_totals = (
        book.loans_with("loan_terms", "payment_status_snapshot", codes=["loan_status"])
        .groupBy("application_id")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_risky()).alias("risky_loans"),
            F.sum("funded_amount").alias("funded"),
            F.sum("out_prncp").alias("outstanding"),
        )
    )
    applications = book["application"].join(
        book["application_address"], "application_id", "left"
    )
    borrowers = (
        book.catalog.with_codes(
            applications.join(loan_totals, "application_id", "left"), "state"
        )
        .groupBy("borrower_id")
        .agg(
            F.count("*").alias("applications"),
            F.count_distinct("state_code").alias("states"),
            *(
                total(column).alias(column)
                for column in ("loans", "risky_loans", "funded")
            ),
            sum_money("outstanding").alias("outstanding"),
        )
    )
    return with_rank(
        materialize(borrowers, "borrowers"),
        -F.col("outstanding"),
        "borrower_id",
        "exposure_rank",
    )


def prior_applications(book: LoanBook, lookback_days: int = 365) -> DataFrame:
    """For each application, return the borrower's application count and funded amount in the lookback window.

    The window excludes the application date. It runs over daily totals, so each partition has at most one row per day.
    """
    day = F.unix_date(real_date("application_date")).alias("day")
    applications = (
        book["application"]
        .select("application_id", "borrower_id", day)
        .filter(F.col("day").isNotNull())
    )
    borrower_window = Window.partitionBy("borrower_id").orderBy("day")
    lookback_window = borrower_window.rangeBetween(-lookback_days, -1)
    history = (
        applications.join(_sum_funded_by_application(book), "application_id", "left")
        .groupBy("borrower_id", "day")
        .agg(F.count("*").alias("applications"), F.sum("funded").alias("funded"))
        .select(
            "borrower_id",
            "day",
            zero_if_null(F.sum("applications").over(lookback_window)).alias(
                "prior_applications"
            ),
            zero_if_null(F.sum("funded").over(lookback_window)).alias("prior_funded"),
            (F.col("day") - F.lag("day").over(borrower_window)).alias(
                "days_since_previous"
            ),
        )
    )
    joined = join_parents(
        applications, [history], ["borrower_id", "day"], spread_by="application_id"
    )
    return joined.select(
        "application_id",
        "borrower_id",
        "prior_applications",
        "prior_funded",
        "days_since_previous",
    )


def compute_risk_by_capacity_quantile(
    book: LoanBook, num_quantiles: int = 10
) -> DataFrame:
    """Compute the risky-loan rate per quantile of monthly income net of the installment. Ties share a quantile."""
    yearly_capacity = (F.col("annual_inc") - 12 * F.col("installment")).alias("yearly")
    capacity_counts = materialize(
        book.loans_with("loan_terms", "applicant_snapshot", codes=["loan_status"])
        .filter(F.col("annual_inc").isNotNull() & F.col("installment").isNotNull())
        .groupBy(yearly_capacity)
        .agg(F.count("*").alias("loans"), F.count_if(is_risky()).alias("risky")),
        "capacities",
    )
    return (
        OrderedGroups([], ["yearly"], like=capacity_counts)
        .annotate(capacity_counts, lower=sum_before(F.col("loans")))
        .withColumn("everyone", capacity_counts.agg(F.sum("loans")).scalar())
        .groupBy(
            F.expr(f"int({num_quantiles} * lower div everyone) + 1").alias("decile")
        )
        .agg(
            F.sum("loans").alias("loans"),
            (F.min("yearly").cast("double") / 12).alias("min_capacity"),
            (F.max("yearly").cast("double") / 12).alias("max_capacity"),
            ratio(F.sum("risky"), F.sum("loans")).alias("risky_rate"),
        )
    )


def find_linked_application_groups(book: LoanBook) -> DataFrame:
    """Group applications into connected components by shared borrower, listing or external key.

    Using borrowers as nodes collapses the largest linked sets before the graph is built. Borrowers sharing
    a listing or key connect to their minimum ID, so the edge count grows linearly, not quadratically.
    """
    applications = book["application"]
    edges = union_all(
        build_borrower_edges(
            applications.select("borrower_id", link.alias("link")).filter(
                F.col("link").isNotNull()
            )
        )
        for link in (F.col("listing_id"), folded("external_application_key"))
    )
    components = connected_components(edges).withColumnRenamed("node", "borrower_id")
    members = join_parents(
        applications.select("application_id", "borrower_id"),
        [components],
        ["borrower_id"],
        spread_by="application_id",
    )
    members = members.select(
        "application_id", F.coalesce("component", "borrower_id").alias("component")
    )
    members = materialize(
        members.join(_sum_funded_by_application(book), "application_id", "left"),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("application_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total("funded").alias("group_funded"),
    )
    return join_parents(
        members, [groups], ["component"], spread_by="application_id"
    ).drop("component", "funded")


def build_borrower_edges(links: DataFrame) -> DataFrame:
    """Build edges from each ``borrower_id`` to the minimum borrower ID with the same ``link``.

    Deduplicate first, since salting by borrower cannot distribute rows with the same borrower and link.
    """
    links = links.distinct()
    shared_links = links.groupBy("link").agg(
        F.min("borrower_id").alias("lowest"), F.max("borrower_id").alias("highest")
    )
    shared_links = shared_links.filter(F.col("lowest") < F.col("highest")).drop(
        "highest"
    )
    edges = join_parents(
        links, [shared_links], ["link"], spread_by="borrower_id", how="inner"
    )
    return edges.select("borrower_id", "lowest").toDF("a", "b")


def _sum_funded_by_application(book: LoanBook) -> DataFrame:
    return (
        book.loans_with("loan_terms")
        .groupBy("application_id")
        .agg(F.sum("funded_amount").alias("funded"))
    )
