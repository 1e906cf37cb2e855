"""Read input streams and run their micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelsync.model import TableSchema
from reelsync.sources.inputs import stream_input
from reelsync.sources.scratch import materialize, temporary_scratch

# Takes a micro-batch and an idempotency tag that is stable across replays of that batch.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    Without an ``interval`` the stream processes all available data and stops. With one, such as
    ``"30 seconds"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(
        self, spark: SparkSession, data_dir: str, schema: TableSchema
    ) -> DataFrame:
        """Read an input table as a stream with the configured batch size."""
        return stream_input(spark, data_dir, schema, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        checkpoint_dir: str,
        mode: str = "append",
    ) -> None:
        """Run ``handler`` on each micro-batch of ``stream``, resuming from ``checkpoint_dir``.

        Each batch is materialized once and read back in the caller's session. The handler can then
        reuse it without rerunning stateful operators, and with adaptive query execution, which
        Spark disables in a stateful stream's own session.
        """
        spark = stream.sparkSession

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch(spark):
                handler(materialize(batch, spark), f"batch{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()
