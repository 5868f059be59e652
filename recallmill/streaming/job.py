"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Applies each micro-batch of a change stream to a set of output tables.

    Progress and state are checkpointed alongside the tables. Spark may replay the last batch on
    restart, so ``store`` must be idempotent. No job sets a watermark, so late-arriving rows are
    never dropped.
    """

    def __init__(self, changes: DataFrame, output_dir: str) -> None:
        self.spark: SparkSession = changes.sparkSession
        self._changes = changes
        self._checkpoint = f"{output_dir}/checkpoint"

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._changes.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored output."""
        self.start().awaitTermination()
        return self.result()
