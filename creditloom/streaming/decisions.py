"""Stream-stream join of applications to their subsequent loan decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.dates import real_date
from creditloom.operators.merge import union_all, filter_new_records
from creditloom.operators.sizing import prefilter_by_keys
from creditloom.operators.skew import join_parents
from creditloom.runtime.scratch import Scratch
from creditloom.runtime.session import run_concurrently
from creditloom.sources.ranges import RangePartitionedTable
from creditloom.sources.store import TableFiles, TableStore
from creditloom.streaming.job import StreamJob

EVENTS = RangePartitionedTable("events", "application_id")
OUTCOMES = RangePartitionedTable("outcomes", "application_id")

APPLICATION_COLUMNS = ("application_id", "application_date")
DECISION_COLUMNS = ("application_id", "loan_id", "decision_date")

_EVENT_KEYS = ("application_id", "loan_id")
_OUTCOME_SCHEMA = (
    "application_id bigint, loan_id bigint, application_date date, days_to_decision int"
)


def union_events(applications_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Union both inputs into events. Rows with a null ``loan_id`` are applications; the rest are decisions."""
    application_events_df = applications_df.select(
        *APPLICATION_COLUMNS
    ).withColumnRenamed("application_date", "day")
    decision_events_df = loans_df.select(*DECISION_COLUMNS).withColumnRenamed(
        "decision_date", "day"
    )
    return union_all([decision_events_df, application_events_df])


class ApplicationDecisions(StreamJob):
    """Left join two streams (see ``union_events``), allowing either side to arrive first, with unbounded lateness.

    An application is output as undecided when it arrives. That row is retracted once a decision dated
    within ``max_days`` of the application date matches it.
    """

    def __init__(self, store: TableStore, max_days: int = 30) -> None:
        super().__init__(store)
        self._max_days = max_days

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", real_date("day")).filter(F.col("day").isNotNull())

    def changes(self, batch_df: DataFrame, scratch: Scratch) -> dict[str, TableFiles]:
        incoming_df = scratch.keep(
            batch_df.groupBy(*_EVENT_KEYS).agg(F.min("day").alias("day"))
        )
        partitions = EVENTS.touched_by(self.store, incoming_df)
        existing_events_df = prefilter_by_keys(
            partitions.read(incoming_df.schema), incoming_df, "application_id"
        )
        new_events_df = scratch.keep(
            filter_new_records(incoming_df, existing_events_df, _EVENT_KEYS)
        )
        writes = {
            EVENTS.name: lambda: partitions.extended_by(new_events_df),
            OUTCOMES.name: lambda: self._outcomes(
                new_events_df, existing_events_df, scratch
            ),
        }
        return run_concurrently(self.store.spark, writes)

    def result(self) -> DataFrame:
        return OUTCOMES.read(self.store, StructType.fromDDL(_OUTCOME_SCHEMA))

    def _outcomes(
        self, new_events_df: DataFrame, existing_events_df: DataFrame, scratch: Scratch
    ) -> TableFiles:
        partitions = OUTCOMES.touched_by(self.store, new_events_df)
        outcomes_df = partitions.read(StructType.fromDDL(_OUTCOME_SCHEMA))
        matches_df = scratch.keep(
            self._new_matches(new_events_df, existing_events_df).select(
                *outcomes_df.columns
            )
        )
        pending_df = union_all(
            [
                outcomes_df.filter(F.col("loan_id").isNull()),
                _filter_applications(new_events_df),
            ]
        )
        undecided_df = pending_df.join(
            matches_df.select("application_id").distinct(),
            "application_id",
            "left_anti",
        )
        return partitions.replaced_by(
            union_all([_filter_decisions(outcomes_df), matches_df, undecided_df])
        )

    def _new_matches(
        self, new_events_df: DataFrame, existing_events_df: DataFrame
    ) -> DataFrame:
        """Return the application-decision matches that involve at least one new event."""
        events_df = union_all(
            [
                new_events_df.withColumn("is_new", F.lit(True)),
                existing_events_df.withColumn("is_new", F.lit(False)),
            ]
        )
        applications_df = _filter_applications(events_df).withColumnRenamed(
            "is_new", "has_just_applied"
        )
        return (
            join_parents(
                _filter_decisions(events_df),
                [applications_df],
                ["application_id"],
                spread_by="loan_id",
                how="inner",
            )
            .filter(F.col("is_new") | F.col("has_just_applied"))
            .withColumn("days_to_decision", F.datediff("day", "application_date"))
            .filter(F.col("days_to_decision").between(0, self._max_days))
        )


def _filter_applications(events_df: DataFrame) -> DataFrame:
    return (
        events_df.filter(F.col("loan_id").isNull())
        .drop("loan_id")
        .withColumnRenamed("day", "application_date")
    )


def _filter_decisions(events_df: DataFrame) -> DataFrame:
    return events_df.filter(F.col("loan_id").isNotNull())
