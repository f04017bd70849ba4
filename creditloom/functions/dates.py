"""Parsing and validation of date strings.

The source database can hold values such as ``0000-00-00`` or ``2019-02-30``. Loads treat these
*invalid* dates differently from nulls, so dates remain strings until they have been validated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE = "0000-00-00"
_MIN_DATE = "0001-01-01"
_DATE_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])\z"
_MICROS_PER_DAY = 86_400_000_000


def real_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD string; return null unless it is a valid date after 0001-01-01."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when((text > _MIN_DATE) & text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_valid_date(column: str) -> Column:
    """Check whether the column holds a valid date; false for both invalid dates and nulls."""
    return real_date(column).isNotNull()


def is_invalid_date(column: str) -> Column:
    """Check whether the column is non-null but not a valid date."""
    return F.col(column).isNotNull() & real_date(column).isNull()


def all_dates_valid_or_missing(*columns: str) -> Column:
    """Check whether every column is either a valid date or null."""
    return reduce(and_, [~is_invalid_date(column) for column in columns])


def date_id(date_col: Column | str) -> Column:
    """Convert a date or validated date string to an integer YYYYMMDD date key."""
    text = (F.col(date_col) if isinstance(date_col, str) else date_col).cast("string")
    return F.replace(text, F.lit("-")).try_cast("int")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
