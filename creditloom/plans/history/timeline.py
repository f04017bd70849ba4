"""Calculations over each loan's ordered updates. A suspense loan can heavily skew the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import utc_day
from creditloom.operators.ordered import (
    OrderedGroups,
    max_before,
    next_row,
    previous_row,
    sum_before,
)
from creditloom.sources.book import LoanBook
from creditloom.sources.schema import UPDATE_ORDER

_MICROS_PER_SECOND = 1_000_000


def build_status_history(book: LoanBook) -> DataFrame:
    """Collapse a loan's consecutive updates with the same status into one period, valid until the next update.

    A deletion closes the current period without opening a new one.
    """
    feed = book["loan_update"]
    updates = feed.select(
        "loan_id", *UPDATE_ORDER, "is_deleted", "loan_status_id"
    ).distinct()
    by_loan = OrderedGroups(["loan_id"], UPDATE_ORDER, like=feed)
    state_columns = ["is_deleted", "loan_status_code"]

    def is_period_boundary(neighbour: str) -> Column:
        same_status = F.col(f"{neighbour}.loan_status_code").eqNullSafe(
            F.col("loan_status_code")
        )
        return (
            F.col(neighbour).isNull() | F.col(f"{neighbour}.is_deleted") | ~same_status
        )

    boundaries = (
        by_loan.annotate(
            book.catalog.with_codes(updates, "loan_status"),
            position=sum_before(F.lit(1)),
            before=previous_row(*state_columns),
            after=next_row(*state_columns, "exported_at"),
        )
        .withColumns(
            {
                "opens": is_period_boundary("before"),
                "closes": is_period_boundary("after"),
            }
        )
        .filter(~F.col("is_deleted") & (F.col("opens") | F.col("closes")))
    )
    start_flag = F.col("opens").cast("int")
    paired = by_loan.annotate(
        boundaries,
        opened=sum_before(start_flag),
        other_end=previous_row("position", "exported_at"),
    )
    period_start = F.when(
        F.col("opens"), F.struct("position", "exported_at")
    ).otherwise(F.col("other_end"))
    return paired.filter("closes").select(
        "loan_id",
        (F.col("opened") + start_flag).cast("int").alias("version"),
        F.col("loan_status_code").alias("loan_status"),
        period_start["exported_at"].alias("valid_from"),
        F.col("after.exported_at").alias("valid_to"),
        (F.col("position") - period_start["position"] + 1).alias("updates"),
    )


def audit_update_delivery(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Summarize duplicate, late and stale updates by the day they were received.

    An update is stale if a newer update for the same loan arrived before it, in which case a naive upsert
    would overwrite newer data.
    """
    arrival_order = ["received_at", *UPDATE_ORDER]
    updates = feed.groupBy("loan_id", *arrival_order).agg(F.count("*").alias("copies"))
    # Ties on received_at are broken by export order, so simultaneous updates never make each other stale.
    by_loan = OrderedGroups(["loan_id"], arrival_order, like=feed)
    updates = by_loan.annotate(updates, newest_seen=max_before(F.col("exported_at")))
    delay_us = F.unix_micros("received_at") - F.unix_micros("exported_at")
    return updates.groupBy(utc_day("received_at").alias("received_day")).agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("updates"),
        F.count_if(delay_us > late_after_hours * 3600 * _MICROS_PER_SECOND).alias(
            "late"
        ),
        F.count_if(F.col("newest_seen") > F.col("exported_at")).alias("stale"),
        F.floor(F.max(delay_us).cast("decimal(20,0)") / _MICROS_PER_SECOND)
        .cast("bigint")
        .alias("max_delay_seconds"),
    )
