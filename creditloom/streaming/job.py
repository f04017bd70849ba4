"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditloom.runtime.scratch import Scratch
from creditloom.sources.store import TableFiles, TableStore

_LAST_BATCH_KEY = "last_stream_batch"


class StreamJob(ABC):
    """A streaming job that owns a table store and makes one commit per micro-batch.

    Processing is idempotent, so duplicate deliveries leave the tables unchanged. Each commit also records
    its batch ID, so a batch that Spark replays after stopping right after the commit is skipped.
    """

    def __init__(self, store: TableStore) -> None:
        self.store = store

    @abstractmethod
    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the input rows and columns that the job needs; this is pushed down to the stream's scan."""

    @abstractmethod
    def changes(
        self, batch_df: DataFrame, scratch: Scratch
    ) -> Mapping[str, TableFiles]:
        """Stage the table changes for a batch filtered by ``relevant``. ``scratch`` is scoped to the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently committed output."""

    def apply(self, df: DataFrame) -> None:
        """Process a DataFrame as a single batch, without starting a streaming query."""
        self._commit(self.relevant(df), {})

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query with a trigger interval such as ``"1 minute"``; if omitted, stop after the available input."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.relevant(stream_df)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.store.root}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # With a new checkpoint, batch IDs restart at 0 under a new query ID, so the key includes both.
        batch_key = f"{self.store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        if self.store.notes.get(_LAST_BATCH_KEY) != batch_key:
            self._commit(batch_df, {_LAST_BATCH_KEY: batch_key})

    def _commit(self, batch_df: DataFrame, notes: Mapping[str, str]) -> None:
        with Scratch(self.store.spark, "batch") as scratch:
            self.store.commit(replace=self.changes(batch_df, scratch), notes=notes)
