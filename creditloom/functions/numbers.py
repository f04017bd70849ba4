"""Aggregation, ratio and rounding expressions used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Return ``total`` as a decimal that is exact to the cent."""
    return total(amount).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding; return null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Compute an unrounded mean from an exact sum. Spark's ``avg`` rounds decimals to the input scale plus 4."""
    return ratio(F.sum(value), F.count(value))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy the condition, treating null as false."""
    return ratio(F.count_if(condition), F.count("*"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half-even. Uses decimal division because doubles would miss exact ties."""
    quotient = F.try_divide(
        numerator.cast("decimal(24,2)"), denominator.cast("decimal(24,2)")
    )
    return F.bround(quotient, scale).cast("double")


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Return ``mean`` with half-even rounding."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def rounded_fraction_where(condition: Column, scale: int) -> Column:
    """Return ``fraction_where`` with half-even rounding."""
    return rounded_ratio(F.count_if(condition), F.count("*"), scale)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int(isnull(`{column}`))" for column in columns))
