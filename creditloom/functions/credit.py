"""Lending constants and column expressions: status groups, income and DTI buckets, and loan terms."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan status values from the source system, and the status groups used in reports.
CURRENT = "Current"
FULLY_PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"
GOOD_STATUSES = (CURRENT, FULLY_PAID)
DELINQUENT_STATUSES = (
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Default",
)
LOST_STATUSES = ("Default", CHARGED_OFF)
RISKY_STATUSES = (*DELINQUENT_STATUSES, CHARGED_OFF)
HIGH_RISK_GRADES = ("D", "E", "F", "G")

# Annual income brackets. Each edge is the inclusive lower bound of the next bracket.
INCOME_LABELS = ("<40k", "40-60k", "60-80k", "80-120k", "120-150k", ">150k")
INCOME_EDGES = (40_000, 60_000, 80_000, 120_000, 150_000)

# Debt-to-income buckets, in percent.
DTI_EDGES = (0, 5, 10, 15, 20, 25, 30, 35, 40, 45, 100)
DTI_LABELS = tuple(f"{low}-{high}" for low, high in pairwise(DTI_EDGES))


def has_status(*statuses: str) -> Column:
    """Check whether ``loan_status_code`` exactly matches one of ``statuses``; null if the status is null."""
    return F.col("loan_status_code").isin(*statuses)


def is_risky() -> Column:
    """Check whether the loan is delinquent, in default or charged off."""
    return has_status(*RISKY_STATUSES)


def is_lost() -> Column:
    """Check whether the loan is in default or charged off."""
    return has_status(*LOST_STATUSES)


def is_late_or_lost(normalized_status: Column) -> Column:
    """Apply the warehouse delinquency rule: any late status, default or charge-off, but not the grace period."""
    return normalized_status.isin(
        *(status.lower() for status in LOST_STATUSES)
    ) | normalized_status.startswith("late")


def has_valid_dti() -> Column:
    """Check whether ``dti`` is within the bucket range, which excludes sentinel values such as -1 and 999."""
    return (F.col("dti") >= DTI_EDGES[0]) & (F.col("dti") < DTI_EDGES[-1])


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the number of ascending ``edges`` less than or equal to ``value``; null for null input."""
    return reduce(lambda acc, edge: acc + (value >= edge).cast("int"), edges, F.lit(0))


def income_bracket(income: Column) -> Column:
    """Return the income bracket label (lower bound inclusive); null for null input."""
    return F.get(F.lit(list(INCOME_LABELS)), bucket_index(income, INCOME_EDGES))


def dti_bucket(dti: Column) -> Column:
    """Return the DTI bucket label (lower bound inclusive); null if out of range."""
    return F.get(F.lit(list(DTI_LABELS)), bucket_index(dti, DTI_EDGES) - 1)


def term_months(code: Column) -> Column:
    """Parse a term code of one to three digits as a number of months; null for any other code."""
    return F.when(code.rlike(r"\A[0-9]{1,3}\z"), code.try_cast("int"))
